"""Personal data and credentials in whole texts.

Four kinds of span follow fixed rules (e-mail addresses, IP addresses, card numbers, phone
numbers). Further candidates have no rule that settles them: credentials, bank account numbers
and national phone numbers. For these, three labelers vote or abstain: the span's own form, a
gazetteer of known beginnings, and the words before it. Expectation-maximisation estimates how
reliable each labeler is from how often they agree, without labelled data. A logistic classifier
trained on the resulting probabilities then decides each span.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from relcat.llm.tables import cut

# Patterns of the kinds with fixed rules. The possessive forms and look-behinds match what the
# plain forms would, in time linear in the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Characters of an account number by country, and a pattern for them with or without blanks.
ACCOUNT_LENGTHS = {"DE": 22, "FR": 27, "ES": 24, "GB": 22, "IT": 27, "NL": 18, "CH": 21, "AT": 20, "BE": 16}
WHOLE_ACCOUNT = "|".join(rf"{country}[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for country, n in ACCOUNT_LENGTHS.items())

# Candidates without a fixed rule: kind, pattern. Account numbers of other countries, or of another
# length, are groups of four and a shorter last one, which has a digit, as a word after the number may be in capitals.
CANDIDATES = {
    "credential": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+={0,2}(?![A-Za-z0-9_+/-])",
    "account": (rf"(?<![A-Za-z0-9])(?:(?:{WHOLE_ACCOUNT})(?![A-Za-z0-9])|"
                r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9]))"),
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
# How known credentials and account numbers begin.
BEGINNINGS = "^(?:AKIA|ASIA|ghp_|gho_|xox[abp]-|sk-|pk_|eyJ|AIza|(?:" + "|".join(ACCOUNT_LENGTHS) + ")[0-9]{2})"
# Words that announce personal data or credentials, in the text just before them.
CONTEXT = ("(?i)(?:password|passwd|pwd|secret|token|api.?key|access.?key|credential|iban|account|konto|compte|cuenta"
           "|phone|tel|call|mobile|fax)[^A-Za-z0-9]{0,6}$")
CONTEXT_LENGTH = 24


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _blocks(items: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of each block of a non-empty array, cut into blocks of the square root of its size."""
    width = _width(items)
    return F.transform(F.sequence(F.lit(1), F.size(items), width), lambda at: use(F.slice(items, at, width)))


def _width(items: Column) -> Column:
    return F.ceil(F.sqrt(F.size(items))).cast("int")


def spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, match, before), in code points, of the leftmost matches that don't overlap.

    ``before`` is the text just before the match, back to the start of the previous one at most.

    A match starts after all gaps and matches before it. Their lengths are summed by blocks, so a text with
    very many matches takes little longer for each.
    """
    empty = F.expr("cast(array() as array<struct<start: bigint, end: bigint, match: string, before: string>>)")

    def located(pairs: Column, steps: Column, sums: Column) -> Column:
        def place(pair: Column, i: Column) -> Column:
            block = F.floor(i / _width(steps)).cast("int")
            inside = F.slice(steps, block * _width(steps) + 1, i - block * _width(steps))
            start = _sum(F.slice(sums, F.lit(1), block)) + _sum(inside) + F.char_length(pair["gap"])
            last = F.when(i > 0, F.get(pairs, i - 1)["match"]).otherwise("")
            before = F.substring(F.concat(last, pair["gap"]), -CONTEXT_LENGTH, CONTEXT_LENGTH)
            return _with(start, lambda at: F.struct(at.alias("start"), (at + F.char_length(pair["match"])).alias("end"),
                                                    pair["match"].alias("match"), before.alias("before")))
        return F.transform(pairs, place)

    def found(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        pairs = F.zip_with(matches, gaps, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
        return _with(pairs, lambda p: _with(
            F.transform(p, lambda x: (F.char_length(x["gap"]) + F.char_length(x["match"])).cast("long")),
            lambda steps: _with(_blocks(steps, _sum), lambda sums: located(p, steps, sums))))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda matches: F.when(F.size(matches) > 0, found(matches)).otherwise(empty))


def apart(candidates: Column, base: Column) -> Column:
    """The candidates that overlap no span of ``base``, looked up by blocks of spans."""
    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def block(some: Column) -> Column:
        return F.struct(F.array_min(F.transform(some, lambda s: s["start"])).alias("start"),
                        F.array_max(F.transform(some, lambda s: s["end"])).alias("end"), some.alias("spans"))

    free = _with(_blocks(base, lambda some: _with(some, block)), lambda blocks: F.filter(candidates, lambda c: ~F.exists(
        blocks, lambda b: F.when(overlap(b, c), F.exists(b["spans"], lambda s: overlap(s, c))).otherwise(False))))
    return F.when((F.size(base) > 0) & (F.size(candidates) > 0), free).otherwise(candidates)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the sum of the digits, every second from the right doubled, is a multiple of ten."""
    places = F.split(F.reverse(digits), "")

    def value(d: Column, i: Column) -> Column:
        n = d.cast("int") * (1 + i % 2)
        return F.coalesce(n - F.when(n > 9, 9).otherwise(0), F.lit(0))

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, n: a + n) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    match = span["match"]
    if kind == "ip":
        return F.forall(F.split(match, "\\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.char_length(_digits(match)).between(16, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.char_length(_digits(match)).between(8, 15)
    return F.lit(True)


def _votes(kind: str, span: Column) -> list[Column]:
    """1 for personal data, 0 against, -1 for no opinion: by form, by gazetteer, by context."""
    match = span["match"]
    digits, letters = match.rlike("[0-9]"), match.rlike("[A-Za-z]")
    if kind == "credential":
        mixed = F.char_length(F.regexp_replace(match, "[^0-9]", "")) * 8 >= F.char_length(match)
        form = F.when(digits & letters & mixed, 1).when(digits & letters, -1).otherwise(0)
    elif kind == "account":
        form = F.when(F.char_length(F.regexp_replace(match, " ", "")).between(15, 34), 1).otherwise(0)
    else:
        form = F.when(match.rlike(r"^\(?[2-9]"), 1).otherwise(0)
    known = F.when(match.rlike(BEGINNINGS), 1).otherwise(-1)
    context = F.when(span["before"].rlike(CONTEXT), 1).otherwise(F.when(form == 0, 0).otherwise(-1))
    return [form, known, context]


def reliabilities(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that spans with each pattern of votes are personal data.

    Expectation-maximisation over counts of vote patterns, with labelers taken as independent
    given the truth. It starts from a simple majority and smooths every rate by one vote.
    """
    belief = {p: (1 + sum(v == 1 for v in p)) / (2 + sum(v >= 0 for v in p)) for p in patterns}
    for _ in range(rounds):
        total = sum(patterns.values())
        prior = (1 + sum(n * belief[p] for p, n in patterns.items())) / (2 + total)
        log_odds = {p: math.log(prior / (1 - prior)) for p in patterns}
        for k in range(len(next(iter(patterns), ()))):
            rate = {}
            for truth in (0, 1):
                weight = {p: n * (belief[p] if truth else 1 - belief[p]) for p, n in patterns.items() if p[k] >= 0}
                right = sum(w for p, w in weight.items() if p[k] == truth)
                rate[truth] = (4 + right) / (5 + sum(weight.values()))  # labelers are right more often than not
            for p in patterns:
                if p[k] >= 0:
                    yes, no = (rate[1], 1 - rate[0]) if p[k] == 1 else (1 - rate[1], rate[0])
                    log_odds[p] += math.log(yes / no)
        belief = {p: 1 / (1 + math.exp(-max(-30, min(30, x)))) for p, x in log_odds.items()}
    return belief


def classifier(rows: list[tuple[list[float], float, float]], steps: int = 400) -> list[float]:
    """Logistic weights for (features, probability, count) rows, the first feature being 1."""
    weights = [0.0] * (len(rows[0][0]) if rows else 1)
    total = sum(n for _, _, n in rows) or 1
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for x, p, n in rows:
            guess = 1 / (1 + math.exp(-max(-30, min(30, sum(w * v for w, v in zip(weights, x))))))
            for i, v in enumerate(x):
                slope[i] += n / total * (guess - p) * v
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def _features(kind: Column | str, votes: list) -> list:
    """What the classifier sees of a span: each labeler's vote for and against, and the kind."""
    if isinstance(kind, str):
        return [1.0, *(float(v == want) for v in votes for want in (1, 0)), *(float(kind == k) for k in CANDIDATES)]
    return [F.lit(1.0), *((v == want).cast("double") for v in votes for want in (1, 0)),
            *((kind == k).cast("double") for k in CANDIDATES)]


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in each whole text.

    Returns one row per row of ``documents``: the id column, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base`` (spans of these four kinds, in this order and by start) and ``added``
    (spans that the classifier accepts and that overlap none of them). A span is
    (kind, start, end) in code points, end exclusive.

    A null text counts as empty and has no spans. Repeated rows each get their result; an empty
    table gives an empty result. Other columns aren't read.
    """
    text = F.col("text")
    base = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    source = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def of_kind(kind: str, found: Column) -> Column:
        return F.transform(F.filter(found, lambda s: _valid(kind, s)),
                           lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def candidates(kind: str) -> Column:
        def described(s: Column) -> Column:
            form, known, context = _votes(kind, s)
            return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                            form.alias("form"), known.alias("known"), context.alias("context"))
        return F.transform(spans(text, CANDIDATES[kind]), described)

    found = source.select("id", F.concat(*(of_kind(k, spans(text, p)) for k, p in base.items())).alias("base"),
                          F.concat(*map(candidates, CANDIDATES)).alias("candidates"))
    found = cut(found.withColumn("candidates", apart(F.col("candidates"), F.col("base"))), "personal-data")

    # At most 27 vote patterns for each kind.
    counted = (found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.form", "c.known", "c.context")
               .count().collect())
    patterns: dict[tuple[int, ...], float] = {}
    for r in counted:
        votes = (r["form"], r["known"], r["context"])
        patterns[votes] = patterns.get(votes, 0) + r["count"]
    belief = reliabilities(patterns)
    weights = classifier([(_features(r["kind"], [r["form"], r["known"], r["context"]]),
                           belief[r["form"], r["known"], r["context"]], r["count"])
                          for r in sorted(counted, key=str)])

    def accepted(c: Column) -> Column:
        terms = [F.lit(w) * x for w, x in zip(weights, _features(c["kind"], [c["form"], c["known"], c["context"]]))]
        return sum(terms[1:], terms[0]) >= 0

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    added = F.transform(F.filter("candidates", accepted), lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select(F.col("id").alias(id_col),
                        *map(count, base),
                        "base", added.alias("added"))


def span_text(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
