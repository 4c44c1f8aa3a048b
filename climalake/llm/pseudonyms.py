"""Pseudonyms for personal data that keep its format.

Numbers and dates pass through a keyed Feistel permutation of their own format:
a card number becomes another valid card number, a date another date.  Equal
values get equal pseudonyms in all documents, different ones different
pseudonyms.  All of it is SQL expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.tables import read

ROUNDS = 8
# Countries by the length of their account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# An account number ends at its country's length, whatever follows; other countries' run on.
IBAN = "|".join(f"(?:{'|'.join(c.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])" for n, c in IBAN_LENGTHS.items())
# What may be personal data; each match is validated before it is replaced.
FORMATS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)++",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN}|[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}(?![A-Za-z0-9]))",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![A-Za-z0-9])",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])",
    "date": r"(?<![\w/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![\w/-])",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])"
    r"|(?<![\w+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![\w-])",
}
FIRST_DAY, DAYS_LEFT, DAYS_RIGHT = "1900-01-01", 200, 365


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def feistel(value: str, left: str, right: str, key: str, kind: str, tweak: str = "null") -> str:
    """SQL that permutes a number below ``left * right`` with a key.

    The number is split in two parts.  In turn each part adds a keyed hash of
    the other, modulo its own range, so every round can be undone.  Each value of
    ``tweak`` gives another permutation.
    """
    term = "cast(conv(substr(sha2(concat_ws(':', {key}, '{kind}', k, {part}, {tweak}), 256), 1, 15), 16, 10) as bigint)"
    of_right, of_left = (term.format(key=_quoted(key), kind=kind, part=p, tweak=tweak) for p in ("s.b", "s.a"))
    return (
        f"aggregate(sequence(1, {ROUNDS}), struct(cast({value} div {right} as bigint) as a, cast({value} % {right} as bigint) as b),"
        f" (s, k) -> if(k % 2 = 1, struct((s.a + {of_right}) % {left} as a, s.b as b),"
        f" struct(s.a as a, (s.b + {of_left}) % {right} as b)), s -> s.a * {right} + s.b)"
    )


def _digits(value: str, key: str, kind: str, tweak: str = "null") -> str:
    """SQL that permutes a string of up to 18 digits among those of its length."""
    power = "cast(rpad('1', {} + 1, '0') as bigint)"
    low, high = power.format(f"(length({value}) div 2)"), power.format(f"(length({value}) - length({value}) div 2)")
    return f"lpad(cast({feistel(f'cast({value} as bigint)', low, high, key, kind, tweak)} as string), length({value}), '0')"


def _luhn(digits: str) -> str:
    """SQL for the Luhn sum modulo 10 of a string of digits."""
    return (
        f"aggregate(transform(split(reverse({digits}), ''), (c, i) -> cast(c as int) * (1 + i % 2)"
        " - if(i % 2 = 1 and cast(c as int) > 4, 9, 0)), 0, (n, d) -> n + d) % 10"
    )


def _mod97(iban: str) -> str:
    """SQL for the remainder of an account number whose country and check digits stand last."""
    return (
        f"aggregate(split({iban}, ''), 0, (n, c) -> if(c rlike '[0-9]', (n * 10 + ascii(c) - 48) % 97,"
        " (n * 100 + ascii(c) - 55) % 97))"
    )


def _refill(template: str, digits: str) -> str:
    """SQL that writes digits into the digit places of a template, from the left."""
    return (
        f"array_join(transform(split({template}, ''), (c, i) -> if(c rlike '[0-9]',"
        f" substr({digits}, length(regexp_replace(substr({template}, 1, i + 1), '[^0-9]', '')), 1), c)), '')"
    )


def pseudonym(key: str) -> str:
    """SQL for the pseudonym of ``x``, a struct of a match ``m``, its ``kind`` and digits ``d``."""
    card = f"concat(p, cast((10 - {_luhn("concat(p, '0')")}) % 10 as string))"
    # An account number's digits after its check digits, in two parts that fit into numbers.
    first, rest = "substr(x.d, 3, 18)", "substr(x.d, 21)"
    figures = f"concat({_digits(first, key, 'iban')}, if({rest} = '', '', {_digits(rest, key, 'iban', first)}))"
    body = _refill("substr(replace(x.m, ' ', ''), 5)", "p")
    check = f"lpad(cast(98 - {_mod97(f"concat({body}, left(x.m, 2), '00')")} as string), 2, '0')"
    day = f"date_diff(x.day, date'{FIRST_DAY}')"
    other_day = f"date_add(date'{FIRST_DAY}', cast({feistel(day, str(DAYS_LEFT), str(DAYS_RIGHT), key, 'date')} as int))"
    octets = "aggregate(split(x.m, '[.]'), 0L, (n, o) -> n * 256 + cast(o as bigint))"
    tail = "right(x.d, least(length(x.d), 10))"
    one = lambda value, name, then: f"element_at(transform(array({value}), {name} -> {then}), 1)"
    return f"""case x.kind
        when 'email' then concat('u', substr(sha2(concat({_quoted(key)}, lower(x.m)), 256), 1, 12), '@example.com')
        when 'secret' then left(repeat(if(x.m rlike '[A-F]', upper(sha2(concat({_quoted(key)}, x.m), 256)),
            sha2(concat({_quoted(key)}, x.m), 256)), length(x.m) div 64 + 1), length(x.m))
        when 'ip' then {one(feistel(octets, '65536L', '65536L', key, 'ip'), 'n',
            "concat_ws('.', n div 16777216, n div 65536 % 256, n div 256 % 256, n % 256)")}
        when 'date' then date_format({other_day}, x.pattern)
        when 'card' then {_refill('x.m', one(_digits('left(x.d, length(x.d) - 1)', key, 'card'), 'p', card))}
        when 'iban' then {one(figures, 'p', one(f'concat({check}, p)', 'q', _refill('x.m', 'q')))}
        else {_refill('x.m', f"concat(left(x.d, length(x.d) - length({tail})), {_digits(tail, key, 'phone')})")} end"""


def _described(found: str) -> str:
    """SQL that gives each match in the column ``found`` its kind, or none if it doesn't validate."""
    iban = "regexp_replace(m, ' ', '')"
    ddmm = "concat_ws('-', substr(m, 7, 4), substr(m, 4, 2), left(m, 2))"
    mmdd = "concat_ws('-', substr(m, 7, 4), left(m, 2), substr(m, 4, 2))"
    digits = "regexp_replace(m, '[^0-9]', '')"
    whole = {kind: _quoted(f"^(?:{pattern})$") for kind, pattern in FORMATS.items()}
    return f"""transform(transform({found}, m -> struct(m, {digits} as d,
        case when m rlike '^[0-9]{{4}}-' then try_cast(m as date)
             when m rlike {whole['date']} then coalesce(try_cast({ddmm} as date), try_cast({mmdd} as date)) end as day,
        case when m rlike '^[0-9]{{4}}-' then 'yyyy-MM-dd' when m like '__.%' then 'dd.MM.yyyy'
             when try_cast({ddmm} as date) is not null then 'dd/MM/yyyy' else 'MM/dd/yyyy' end as pattern)),
        x -> struct(x.m, x.d, x.day, x.pattern, case
            when x.m like '%@%' then 'email'
            when x.m rlike {whole['secret']} then 'secret'
            when x.m rlike {whole['iban']} then if({_mod97(f"concat(substr({iban.replace('m,', 'x.m,')}, 5), left({iban.replace('m,', 'x.m,')}, 4))")} = 1, 'iban', null)
            when x.m rlike {whole['ip']} then if(exists(split(x.m, '[.]'), o -> cast(o as int) > 255), null, 'ip')
            when x.m rlike {whole['date']} then if(x.day between date'{FIRST_DAY}'
                and date_add(date'{FIRST_DAY}', {DAYS_LEFT * DAYS_RIGHT - 1}), 'date', null)
            when x.m rlike {whole['ssn']} then 'ssn'
            when x.m rlike {whole['phone']} then 'phone'
            when {_luhn('x.d')} = 0 then 'card' end as kind))"""


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with personal data in ``text`` replaced, and the number of replacements.

    Emails, IBANs, IP addresses, dates from 1900 to 2099, social security,
    card and phone numbers and long hexadecimal secrets are replaced; numbers
    that fail their check digits stay.  Null stays null with no replacements.
    Adds ``n_replaced``.
    """
    # Longer than any column, so that none is hidden.
    found, replaced = (f"{name}_{'_' * max(map(len, documents.columns))}" for name in ("found", "replaced"))
    pattern = _quoted("|".join(FORMATS.values()))
    matches = f"if({text} rlike '[0-9@]', regexp_extract_all({text}, {pattern}, 0), array())"
    return (
        documents.withColumn(found, F.expr(f"coalesce({matches}, cast(array() as array<string>))"))
        .withColumn(found, F.expr(f"if(size({found}) = 0, null, {_described(found)})"))
        .withColumn(replaced, F.expr(f"transform({found}, x -> if(x.kind is null, x.m, {pseudonym(key)}))"))
        .withColumn(text, F.expr(
            f"if({found} is null, {text}, array_join(transform(split({text}, {pattern}),"
            f" (gap, i) -> concat(gap, coalesce(get({replaced}, i), ''))), ''))"
        ))
        .withColumn("n_replaced", F.expr(f"coalesce(size(filter({found}, x -> x.kind is not null)), 0)"))
        .drop(found, replaced)
    )


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "replace with a secret key") -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymise(read(spark, folder, "documents").select("doc_id", "text"), key)
