"""DataFrame operators of the weather lake, each a ``DataFrame -> DataFrame`` function."""
