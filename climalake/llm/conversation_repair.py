"""Repair of the turn order of conversations with the fewest edits.

A model for dialogue learns from an optional system message followed by pairs
of user and assistant turns.  Collected conversations have blank, repeated and
cut-off turns, or lack some.  The edits that mend a conversation depend only on
the roles and faults of its turns, one symbol each, and most conversations
share long runs of symbols.  Re-Pair finds these runs; the best edits of a run
are worked out once, from those of its two halves.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.llm.tables import bound_batches, staged

BLANKS = " \t\n\x0b\x0c\r"
# A turn's symbol: its role's initial (another one, s, u, a) times four, plus its fault.
SYMBOLS = "abcdefghijklmnop"
FAULTS = ("none", "blank", "duplicate", "truncated")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What may follow: at the start, after a system, after a user and after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

FIRST_RULE = 0x4E00
RULES_A_ROUND, ROUNDS = 64, 8
# Turn numbers that one row holds; a longer conversation takes several rows.
PART_TURNS = 1024


def letters(rope) -> str:
    """The text of a rope: a string, or a pair of ropes."""
    out, todo = [], [rope]
    while todo:
        if isinstance(top := todo.pop(), str):
            out.append(top)
        else:
            todo += top[::-1]
    return "".join(out)


def best(options: list) -> tuple | None:
    """The cheapest (cost, audit) pair; of equally cheap ones the first audit in ASCII order."""
    least = min((cost for cost, _ in options), default=None)
    options = [x for x in options if x[0] == least]
    return min(options, key=lambda x: letters(x[1])) if len(options) > 1 else options[0] if options else None


def then(first: list, second: list) -> list:
    """Min-plus product: the best way from each state to each other by one matrix, then the other."""
    return [
        [best([(a[0] + b[j][0], (a[1], b[j][1])) for a, b in zip(row, second) if a and b[j]]) for j in range(4)]
        for row in first
    ]


def _inserts() -> list:
    """The turns put in between two others, if any."""
    out = [[None] * 4 for _ in range(4)]
    for state in range(4):
        at, put = state, 0
        while out[state][at] is None:
            out[state][at] = (put * INSERT, "I" * put)
            at, put = DUE[at], put + 1
    return out


INSERTS = _inserts()


def turn_matrix(symbol: str) -> list:
    """The best edit of one turn, and inserts after it, between any two states."""
    initial, fault = divmod(SYMBOLS.index(symbol), 4)
    out = [[None] * 4 for _ in range(4)]
    for state in range(4):
        options = {state: [(DELETE, "D")]}
        if FAULTS[fault] not in ("blank", "duplicate"):
            extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
            if (kept := AFTER.get((state, " sua"[initial]))) is not None:
                options.setdefault(kept, []).append((extra, "K"))
            options.setdefault(DUE[state], []).append((REROLE + extra, "R"))
        for at, ways in options.items():
            out[state][at] = best(ways)
    return then(out, INSERTS)


def grammar(sequences: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair rules (pair, new symbol) of the column ``sequence``, most frequent pairs of all rows first.

    Each round counts the neighbours in all sequences and replaces the most
    frequent pairs that can't overlap one another.  The driver sees 64 pairs a
    round, and eight rounds at most; runs that no rule covers stay as they are.
    """
    rules: list[tuple[str, str]] = []
    texts = staged(sequences.groupBy("sequence").agg(F.count("*").alias("weight")), "turn-sequences")
    for _ in range(ROUNDS):
        pairs = (
            texts.where(F.length("sequence") > 1)
            .select("weight", F.explode(F.expr("transform(sequence(1, length(sequence) - 1), i -> substring(sequence, i, 2))")).alias("pair"))
            .groupBy("pair").agg(F.sum("weight").alias("n")).where("n > 1")
            .orderBy(F.desc("n"), "pair").limit(RULES_A_ROUND).collect()
        )
        new: list[tuple[str, str]] = []
        for pair, _ in pairs:
            if not any(pair[0] == other[1] or pair[1] == other[0] for other, _ in new):
                new.append((pair, chr(FIRST_RULE + len(rules) + len(new))))
        if not new:
            break
        rules += new
        shorter = F.col("sequence")
        for pair, symbol in new:
            shorter = F.replace(shorter, F.lit(pair), F.lit(symbol))
        texts = staged(texts.select(shorter.alias("sequence"), "weight"), "turn-sequences")
    return rules


def rule_matrices(rules: list[tuple[str, str]]) -> dict[str, list]:
    """The matrix of every turn symbol and rule, each rule's from those of its pair."""
    out = {symbol: turn_matrix(symbol) for symbol in SYMBOLS}
    for (left, right), symbol in rules:
        out[symbol] = then(out[left], out[right])
    return out


def cheapest(sequence: str, rules: list[tuple[str, str]], matrices: dict[str, list]) -> tuple[int, str]:
    """Cost and audit of the best repair of a sequence of turn symbols."""
    for pair, symbol in rules:
        sequence = sequence.replace(pair, symbol)
    line = [INSERTS, *map(matrices.__getitem__, sequence)]
    while len(line) > 1:
        line = [then(*line[i : i + 2]) if i + 1 < len(line) else line[i] for i in range(0, len(line), 2)]
    cost, audit = best([line[0][START][end] for end in (START, ASSISTANT) if line[0][START][end]])
    return cost, letters(audit)


def repaired_turns(sequence: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns after the edits: the number of the old turn (null: a new one) and its new role (null: its own)."""
    state, at, out = START, 0, []
    for edit in audit:
        if edit == "K":
            out.append((at, None))
            state = AFTER[state, " sua"[SYMBOLS.index(sequence[at]) // 4]]
        elif edit in "RI":
            state = DUE[state]
            out.append((at if edit == "R" else None, ROLES[state]))
        at += edit != "I"
    return out


PLAN = "cost long, audit string, turns array<array<struct<turn: int, role: string>>>"


def _plans(rules: list, matrices: dict, parts: pd.Series) -> pd.DataFrame:
    @lru_cache(4096)
    def plan(*parts: str) -> tuple:
        cost, audit = cheapest("".join(parts), rules, matrices)
        turns, out, begin = repaired_turns("".join(parts), audit), [], 0
        for no, part in enumerate(parts):
            # New turns stay with the old turn before them.
            end = begin + len(part)
            upto = len(turns) if no == len(parts) - 1 else next((i for i, t in enumerate(turns) if (t[0] or 0) >= end), len(turns))
            out.append([{"turn": None if t is None else t - begin, "role": role} for t, role in turns[:upto]])
            turns, begin = turns[upto:], end
        return cost, audit, out

    return pd.DataFrame([plan(*p) for p in parts], columns=["cost", "audit", "turns"])


def fault(text: Column) -> Column:
    """Number of the text's own fault in ``FAULTS``."""
    trimmed = F.rtrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", 1).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)


def _conversation_parts(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Turns in order, ``part_turns`` turn numbers a row; part 0 knows whether others follow."""
    part = F.coalesce(F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0)), F.lit(0)).cast("long")
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), fault(text).alias("fault"))
    own = F.struct(part.alias("part"), turn.alias("turn"))
    more = F.struct(F.lit(0).cast("long").alias("part"), F.lit(None).cast("struct<turn:long,role:string,text:string,fault:int>").alias("turn"))
    return (
        conversations.select("conv_id", F.explode(F.when(part > 0, F.array(own, more)).otherwise(F.array(own))).alias("own"))
        .select("conv_id", "own.*").groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.bool_or(F.col("part").eqNullSafe(0) & F.col("turn").isNull()).alias("more"))
        .withColumn("long", F.expr("part > 0 or more")).drop("more")
    )


def _with_sequence(parts: DataFrame, seen: str) -> DataFrame:
    """Adds one symbol per turn; ``seen`` tells whether turn ``t`` came in an earlier part."""
    again = f"({seen} or exists(slice(turns, 1, i), e -> e.role = t.role and e.text = t.text))"
    initial = "4 * (case left(t.role, 1) when 's' then 1 when 'u' then 2 when 'a' then 3 else 0 end)"
    return parts.withColumn("sequence", F.expr(
        f"array_join(transform(turns, (t, i) -> substring('{SYMBOLS}', 1 + {initial} + "
        f"(case when t.fault = 1 then 1 when {again} then 2 else t.fault end), 1)), '')"
    ))


def _seen_before(parts: DataFrame) -> DataFrame:
    """The parts with their sequences anew, now that turns which an earlier part has count as repeated."""
    digest = "sha2(concat(t.role, ':', t.text), 256)"
    held = parts.select("conv_id", "part", F.explode(F.expr(f"array_distinct(transform(turns, t -> {digest}))")).alias("digest"))
    first = held.groupBy("conv_id", "digest").agg(F.min("part").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    seen = held.join(first, ["conv_id", "digest"]).where("part > first").groupBy("conv_id", "part").agg(F.collect_list("digest").alias("seen"))
    return _with_sequence(parts.join(seen, ["conv_id", "part"], "left"), f"coalesce(array_contains(seen, {digest}), false)").drop("seen")


# What is known of a part without its texts.
OUTLINE = """struct(part, sequence, array_min(turns.turn) as low, array_max(turns.turn) as high,
 size(array_distinct(filter(turns.turn, n -> n is not null))) as n_turns)"""
INITIALS = "xxxxssssuuuuaaaa"
MEASURES = {
    "gaps": "coalesce(array_max(parts.high) - array_min(parts.low) + 1 - aggregate(parts.n_turns, 0L, (n, x) -> n + x), 0L)",
    "blank": "cast(regexp_count(sequence, '[bfjn]') as long)",
    "duplicate": "cast(regexp_count(sequence, '[cgko]') as long)",
    "truncated": "cast(regexp_count(sequence, '[dhlp]') as long)",
    "illegal": f"cast(greatest(length(sequence) - 1, 0) - regexp_count(translate(sequence, '{SYMBOLS}', '{INITIALS}'), '(?=su|ua|au)') as long)",
    "cost": "plan.cost",
    "audit": "plan.audit",
}
REPAIRED = "transform(edits, e -> struct(coalesce(e.role, turns[e.turn].role) as role, coalesce(turns[e.turn].text, '') as text))"


def repair_conversations(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The repaired turns of every conversation, what was wrong with it and what the repair costs.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns count in the order of ``turn`` (nulls first), then role and
    text; a null role or text counts as one space.  A turn is blank, or repeats
    an earlier one, or ends without ``.``, ``!`` or ``?``.  Blank and repeated
    turns are deleted (cost 4).  Others are kept, get the role that is due (3) or
    go (4); unfinished ones cost 3 more if they stay.  Missing turns come in with
    an empty text (3).  Of equally cheap repairs the one whose edit letters
    (``D``, ``I``, ``K``, ``R``) sort first is taken.

    Returns one row per conversation and ``part`` with ``repaired`` (structs of
    role and text).  Parts hold ``part_turns`` turn numbers each, so a
    conversation of any length spreads over tasks; nearly all have part 0 alone.
    ``measures`` (gaps in the turn numbers, turns by fault, neighbours in a wrong
    order, cost and edit letters) is on part 0 and null on others.  ``long``
    marks the parts of conversations with several.
    """
    bound_batches(conversations.sparkSession)
    parts = staged(_with_sequence(_conversation_parts(conversations, part_turns), "false"), "turns")
    whole, long_ = parts.where("not long"), staged(_seen_before(parts.where("long")), "long-turns")
    rules = grammar(whole.select("sequence").unionByName(long_.select("sequence")))
    plan = F.pandas_udf(partial(_plans, rules, rule_matrices(rules)), PLAN, F.PandasUDFType.SCALAR)

    def measured(frame: DataFrame) -> DataFrame:
        frame = frame.withColumn("plan", plan("parts.sequence")).withColumn("sequence", F.expr("array_join(parts.sequence, '')"))
        return frame.withColumn("measures", F.struct(*(F.expr(how).alias(name) for name, how in MEASURES.items())))

    whole = measured(whole.select("conv_id", "part", "long", "turns", F.array(F.expr(OUTLINE)).alias("parts")))
    whole = whole.withColumn("edits", F.expr("plan.turns[0]"))
    outlines = long_.select("conv_id", F.expr(OUTLINE).alias("outline")).groupBy("conv_id").agg(F.sort_array(F.collect_list("outline")).alias("parts"))
    edits = measured(outlines).select("conv_id", "measures", F.posexplode("plan.turns").alias("no", "edits"), "parts").select(
        "conv_id", F.expr("parts[no].part").alias("part"), F.expr("if(no = 0, measures, null)").alias("measures"), "edits"
    )
    long_ = long_.alias("l").join(edits.alias("e"), F.expr("l.conv_id <=> e.conv_id and l.part = e.part")).select("l.*", "measures", "edits")
    out = ["conv_id", "part", "long", F.expr(REPAIRED).alias("repaired"), "measures"]
    return whole.select(*out).unionByName(long_.select(*out))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the parts' texts of each conversation, which come in order."""
    running, measures = None, None
    for batch in batches:
        for first, text, found in zip(batch["part"] == 0, batch["text"], batch["measures"]):
            if first and running:
                yield pd.DataFrame([{**measures, "repaired_sha256": running.hexdigest()}])
            if first:
                running, measures, begun = hashlib.sha256(), found, False
            if text is not None:
                running.update(("\n" * begun + text).encode("utf-8", "replace"))
                begun = True
    if running:
        yield pd.DataFrame([{**measures, "repaired_sha256": running.hexdigest()}])


def repair_report(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The measures of each conversation and the SHA-256 of its repaired turns (``role:text`` lines)."""
    lines = F.expr("if(size(repaired) > 0, array_join(transform(repaired, r -> concat(r.role, ':', r.text)), '\n'), null)")
    parts = repair_conversations(conversations, part_turns).select("conv_id", "part", "long", lines.alias("text"), "measures")
    whole = parts.where("not long").select("conv_id", "measures.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256"))
    found = F.when(F.col("part") == 0, F.struct("conv_id", "measures.*")).alias("measures")
    long_ = parts.where("long").select("conv_id", "part", "text", found).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.unionByName(long_.select("part", "text", "measures").mapInPandas(_digests, whole.schema))
