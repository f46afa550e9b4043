"""Personal data in texts, in DataFrame functions only.

Addresses and numbers with a fixed form are found by patterns. Secrets have
none, so several weak labelers vote on every token that might be one;
expectation-maximisation estimates how reliable each labeler is, and the votes
it believes train the classifier that decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import keeps_columns, whole_text

# A match starts at the start of a run of its characters or where the last
# match ended, and runs give nothing back; both only save time on long runs.
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for the pattern to match at all.
_POSSIBLE = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}

# Words that announce a secret, and the marks between them and it.
_NAMES = r"(?:password|passwd|pwd|token|secret|api_?key)\x20?[=:]\x20?[\"']?"
_NAMED = rf"(?i){_NAMES}$"
_ROUTINE = r"(?i)(?:version|license|licence|page|chapter|by|cc|no|[0-9.,@])[\x20.,@-]*$"  # what stands before common numbers

# Tokens that might be a secret: with a digit, or of any form after such a word.
_TOKEN = (
    r"(?<![A-Za-z0-9_+/-])(?:[A-Za-z_+/-]*+[0-9][A-Za-z0-9_+/-]*+"
    rf"|(?<=[=:]\x20?[\"']?)(?<=(?i:{_NAMES}))[A-Za-z_+/-]++)"
)

# Gazetteer: what access keys of well-known issuers start with, and common
# terms that mix letters and digits.
ISSUED_KEYS = (
    "AIza", "AKIA", "ASIA", "SG.", "dop_v1_", "github_pat_", "gho_", "ghp_", "ghr_", "ghs_", "ghu_", "glpat-", "hf_", "npm_", "pypi-",
    "rk_live_", "rk_test_", "shpat_", "sk-", "sk_live_", "sk_test_", "xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-", "ya29.",
)
COMMON_TERMS = (
    "base64", "covid-19", "h264", "h265", "http2", "ipv4", "ipv6", "iso-8859-1", "log4j", "md5", "mp3", "mp4", "sha1", "sha256", "sha512",
    "utf-16", "utf-8", "utf8", "web3", "win32", "x86_64",
)
_ISSUED = "^(?:" + "|".join(ISSUED_KEYS).replace(".", r"\.") + ")"

# Numbers that are summed up one by one; longer arrays are cut into such blocks.
BLOCK = 64

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(lengths: Column, levels: int = 3) -> Column:
    """For each number of an array the sum of those before it.

    Appending to an array copies it, so sums are taken inside blocks and then
    over the blocks' totals: the time grows with the array, not its square.
    """
    def append(sums: Column, length: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + length))

    def inside(block: Column) -> Column:
        return F.aggregate(block, F.array(F.lit(0)), append)

    def over_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
        blocks = F.transform(starts, lambda at: inside(F.slice(numbers, at, F.lit(BLOCK))))
        return _with(blocks, lambda found: _with(
            running_sums(F.transform(found, lambda b: F.element_at(b, -1)), levels - 1),
            lambda before: F.flatten(F.transform(found, lambda b, i: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda x: x + F.get(before, i)))),
        ))

    if levels == 1:
        return _with(inside(lengths), lambda sums: F.slice(sums, F.lit(1), F.size(sums) - 1))
    return _with(lengths, lambda n: F.when(F.size(n) <= BLOCK, running_sums(n, 1)).otherwise(over_blocks(n)))


def locate(docs: DataFrame, into: str, pattern: str, possible: Column) -> DataFrame:
    """``docs`` (with ``_text``) plus the array ``into`` of leftmost matches that
    do not overlap: start, end (code points, end exclusive), value and the text
    between the last match and this one."""
    text = F.col("_text")
    # Matches and the gaps between them take turns, so lengths give positions.
    step = docs.withColumn("_match", F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))).withColumn(
        "_gap", F.when(F.size("_match") > 0, F.split(text, pattern, -1))
    )
    step = step.withColumn("_pair", F.arrays_zip("_match", F.slice("_gap", F.lit(1), F.size("_match")).alias("_gap")))
    before = running_sums(F.transform("_pair", lambda p: F.length(p["_gap"]) + F.length(p["_match"])))
    step = step.withColumn("_from", before).withColumn("_pair", F.arrays_zip("_match", F.col("_pair._gap").alias("_gap"), "_from"))
    start = lambda p: p["_from"] + F.length(p["_gap"])
    spans = F.transform("_pair", lambda p: F.struct(
        start(p).alias("start"), (start(p) + F.length(p["_match"])).alias("end"), p["_match"].alias("value"), F.right(p["_gap"], F.lit(24)).alias("before")
    ))
    return step.withColumn(into, F.coalesce(spans, F.array().cast(_SPANS))).drop("_match", "_gap", "_pair", "_from")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a number pass the Luhn check."""
    def weight(i: Column) -> Column:
        digit = F.substring(F.reverse(_digits(value)), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(_digits(value))), F.lit(0), lambda sum_, i: sum_ + weight(i)) % 10 == 0


_VALID = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: s["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": lambda s: F.when(F.length(_digits(s["value"])).between(16, 19), _luhn(s["value"])).otherwise(False),
    "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
}


def _votes(token: Column) -> dict[str, Column]:
    """1: private, 0: not, -1: no opinion; one vote of each labeler."""
    value, before = token["value"], token["before"]
    one_of = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
    return {
        "form": one_of(value.rlike("^(?:[0-9a-f]{16,}|[A-Z0-9]{20})$") & value.rlike("[A-Za-z]"), value.rlike("^[0-9]+$")),
        "gazetteer": one_of(value.rlike(_ISSUED), F.lower(value).isin(*COMMON_TERMS)),
        "context": one_of(before.rlike(_NAMED), before.rlike(_ROUTINE)),
        "length": one_of(F.length(value) >= 18, F.length(value) < 12),
    }


def _features(token: Column) -> dict[str, Column]:
    """What the classifier looks at, each a small number."""
    value = token["value"]
    share = F.length(_digits(value)) / F.length(value)
    return {
        "size": F.least(F.floor(F.length(value) / 4), F.lit(8)).cast("int"),
        "digits": F.ceil(share * 4).cast("int"),
        "case": (value.rlike("[a-z]").cast("int") + 2 * value.rlike("[A-Z]").cast("int")),
        "assigned": token["before"].rlike("[=:]\x20?[\"']?$").cast("int") + token["before"].rlike(_NAMED).cast("int"),
        "issued": value.rlike(_ISSUED).cast("int"),
    }


def label_model(patterns: Iterable[tuple[Sequence[int], float]], rounds: int = 50) -> list[float]:
    """The probability that each pattern of votes is private.

    Expectation-maximisation over two hidden classes: labelers err on their
    own, each at its own rate. It starts from the majority of the votes.
    ``patterns`` has the votes (1, 0 or -1 for none) and their count.
    """
    patterns = list(patterns)
    belief = []
    for votes, _ in patterns:
        cast = [v for v in votes if v >= 0]
        belief.append((sum(cast) + 0.5) / (len(cast) + 1))
    for _ in range(rounds):
        mass = [1.0, 1.0]
        given = [defaultdict(lambda: 0.1), defaultdict(lambda: 0.1)]
        for (votes, count), p in zip(patterns, belief):
            for side, weight in enumerate((count * (1 - p), count * p)):
                mass[side] += weight
                for labeler, vote in enumerate(votes):
                    given[side][labeler, vote] += weight
        odds = lambda votes: math.log(mass[1] / mass[0]) + sum(
            math.log(given[1][at] / (mass[1] + 0.3)) - math.log(given[0][at] / (mass[0] + 0.3)) for at in enumerate(votes)
        )
        belief = [1 / (1 + math.exp(-max(-30.0, min(30.0, odds(votes))))) for votes, _ in patterns]
    return belief


def fit_spans(rows: Iterable[tuple[Sequence[int], float, float]], rounds: int = 300) -> dict:
    """Logistic weights of feature values, from rows of feature values, the
    believed probability and the count. Key ``None`` has the constant."""
    rows = [(list(enumerate(values)), belief, count) for values, belief, count in rows]
    total = sum(count for *_, count in rows) or 1
    weights: dict = defaultdict(float)
    for _ in range(rounds):
        slope, scale = defaultdict(float), defaultdict(float)
        for values, belief, count in rows:
            score = weights[None] + sum(weights[v] for v in values)
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))
            for v in (None, *values):
                slope[v] += count * (belief - p)
                scale[v] += count
        for v, d in slope.items():  # each weight moves by its own rows' mean error
            weights[v] += 2.0 * d / (scale[v] + 1e-4 * total) - 0.001 * weights[v]
    return dict(weights)


@keeps_columns
def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the arrays ``email``, ``ip``, ``card``, ``phone`` and
    ``secret`` of spans (start and end in code points, end exclusive).

    The first four hold all matches of their patterns that pass the checks on
    numbers. ``secret`` adds tokens that the trained classifier takes for
    passwords, keys or the like and that overlap none of these; a number is one
    only after a word such as "password=". The classifier
    learns from the whole table: counts of equal votes and features, at most a
    few thousand rows, are all that leaves the tasks. A null or empty text has
    no spans, repeated rows get equal ones, an empty table stays empty, and
    existing columns of the five names are replaced.
    """
    plain = docs.drop(*PATTERNS, "secret").withColumn("_text", whole_text())
    token = F.col("_token")
    features = [x.alias(k) for k, x in _features(token).items()]
    counts = locate(plain.select("_text"), "_tokens", _TOKEN, F.lit(True)).select(F.explode("_tokens").alias("_token")).select(
        F.array(*_votes(token).values()).alias("votes"), F.array(*features).alias("features")
    ).groupBy("votes", "features").count().collect()  # bounded by the few values of votes and features
    counts.sort(key=lambda r: (r["votes"], r["features"]))
    votes = defaultdict(int)
    for row in counts:
        votes[tuple(row["votes"])] += row["count"]
    belief = dict(zip(votes, label_model(votes.items())))
    weights = fit_spans((row["features"], belief[tuple(row["votes"])], row["count"]) for row in counts)

    found = plain
    for kind, pattern in PATTERNS.items():
        possible = F.col("_text").contains("@") if kind == "email" else F.col("_text").rlike(_POSSIBLE[kind])
        found = locate(found, kind, pattern, possible).withColumn(kind, F.filter(kind, _VALID[kind]))
    found = locate(found, "secret", _TOKEN, F.lit(True)).withColumn("_base", F.concat(*PATTERNS))

    def score(span: Column) -> Column:
        total = F.lit(weights.get(None, -1.0))
        for at, value in enumerate(_features(span).values()):
            own = {k[1]: w for k, w in weights.items() if k is not None and k[0] == at}
            if own:
                table = F.create_map(*[F.lit(x) for pair in own.items() for x in pair])
                total = total + F.coalesce(F.try_element_at(table, value), F.lit(0.0))
        return total

    apart = lambda span: ~F.exists("_base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    believable = lambda s: (F.length(s["value"]) >= 8) & (s["value"].rlike("[A-Za-z]") | s["before"].rlike(_NAMED))
    private = F.filter("secret", lambda s: believable(s) & (score(s) > 0) & apart(s))
    found = found.withColumn("secret", private)
    bare = {k: F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for k in (*PATTERNS, "secret")}
    return found.withColumns(bare).drop("_text", "_base")


def list_spans(*kinds: str) -> Column:
    """All spans as ``kind:start:end``, joined by commas, kind after kind."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(named, kinds)), ",")
