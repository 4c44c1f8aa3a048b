"""Sources and sinks: lake tables, landed responses, requests and fetching."""
