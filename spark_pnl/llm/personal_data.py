r"""Personal data in texts: what has a known form, and what stands where such data stands.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They
are the seeds of a search for identifiers of no known form. The words right before a
seed are a cue (``phone: ``). How far a cue can be trusted is the share of all its
occurrences that are followed by a known identifier. An identifier after trusted cues
becomes known itself, and may show further cues in the next round. In the end, what
looks like an identifier and follows a trusted cue is personal data, too.

Everything runs as Spark expressions. Patterns use possessive quantifiers and look
behind themselves, so that no text, however long, is scanned again from every letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_pnl.llm.rows import ROW, text_or_empty, with_row_key
from spark_pnl.session import staged

# Kinds in the order in which spans with the same start are listed
KINDS = ["email", "ip", "card", "phone"]
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9]){11}+(?:[ -]?+[0-9])*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Numbers, also in groups, and words with a digit or an @ in them
IDENTIFIER = (
    r"(?<![\p{L}\p{N}_@.%+/-])(?:[+(]{0,2}[0-9]++(?:[ ().-]{1,3}[0-9]++)*+|[A-Za-z_.%+/-]*+[0-9@])"
    r"[A-Za-z0-9_@%+/-]*+(?:\.[A-Za-z0-9_@%+/-]++)*+"
)
MIN_IDENTIFIER = 5
CUE = r"\p{L}{2,20}[^\p{L}\p{N}+(]{1,4}"
MIN_SEEDS, MIN_TRUST, ROUNDS = 3, 0.7, 3


def luhn(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)


def running_sums(numbers: str, block: int = 512) -> Column:
    """Sums of the numbers before each place of an array column.

    An array that grows is copied at each step, so sums grow within blocks only.
    """
    sums = lambda part, start: F.aggregate(
        part, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n))
    )
    blocks = F.transform(F.sequence(F.lit(1), F.size(numbers), F.lit(block)), lambda at: F.slice(numbers, at, block))
    totals = F.transform(blocks, lambda part: F.aggregate(part, F.lit(0), lambda a, n: a + n))
    inner = lambda part, start: F.slice(sums(part, start), F.lit(1), F.size(part))
    return F.flatten(F.zip_with(blocks, F.slice(sums(totals, F.lit(0)), F.lit(1), F.size(totals)), inner))


def _matches(texts: DataFrame, name: str, pattern: str, needs: Column) -> DataFrame:
    """Add column ``name``: start, end, value and cue of every match of ``pattern``.

    The text between the matches tells where they are. ``needs`` is a quick test that
    every text with a match passes.
    """
    none = F.array().cast("array<string>")
    texts = texts.withColumns({
        "_value": F.when(needs, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none),
        "_gap": F.when(needs, F.split("text", pattern, -1)).otherwise(none),
    })
    steps = F.zip_with("_gap", "_value", lambda g, v: F.length(g) + F.coalesce(F.length(v), F.lit(0)))
    texts = texts.withColumn("_steps", F.when(F.size("_value") > 0, steps)).withColumn("_before", running_sums("_steps"))
    start = lambda i: F.get("_before", i) + F.length(F.get("_gap", i))
    cue = lambda i: F.lower(F.regexp_extract(F.right(F.get("_gap", i), F.lit(30)), f"{CUE}$", 0))
    found = F.transform("_value", lambda v, i: F.struct(
        start(i).alias("start"), (start(i) + F.length(v)).alias("end"), v.alias("value"), cue(i).alias("cue")
    ))
    return texts.withColumn(name, found).drop("_value", "_gap", "_steps", "_before")


def find_forms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``_row_key``, ``doc_id``, ``known`` and ``other`` of every text.

    ``known`` holds the matches of all :data:`FORMS`, by start and kind; those that
    fail their check (parts of an address up to 255, the Luhn check, the number of
    digits) are dropped. ``other`` holds what looks like an identifier elsewhere.
    """
    texts = with_row_key(docs).select(ROW, F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    digit = F.col("text").rlike("[0-9]")
    needs = {"email": F.contains("text", F.lit("@")), "ip": digit, "card": digit, "phone": F.contains("text", F.lit("+"))}
    for kind, pattern in FORMS.items():
        texts = _matches(texts, kind, pattern, needs[kind])
    texts = _matches(texts, "any", IDENTIFIER, digit | needs["email"]).drop("text")

    def checked(number: int, kind: str) -> Column:
        valid = F.filter(kind, lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"], m["value"], m["cue"]))

    known = F.array_sort(F.concat(*[checked(number, kind) for number, kind in enumerate(KINDS)]))
    texts = texts.select(ROW, "doc_id", known.alias("known"), "any")
    apart = lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    other = F.filter("any", lambda m: (F.length(m["value"]) >= MIN_IDENTIFIER) & (m["cue"] != "") & apart(m))
    return texts.select(ROW, "doc_id", "known", other.alias("other"))


def trusted_cues(
    docs: DataFrame, found: DataFrame, text_col: str = "text",
    min_seeds: int = MIN_SEEDS, min_trust: float = MIN_TRUST, rounds: int = ROUNDS,
) -> DataFrame:
    """``cue``, ``kind`` and ``trust`` of the cues that personal data follows.

    A graph links cues with the identifiers that follow them. A cue's trust is the sum
    of the trust in these, seeds counting 1, over all places where the cue stands,
    whatever follows. An identifier is trusted as its best cue. A cue needs
    ``min_seeds`` different identifiers and a trust of ``min_trust``.
    """
    seeds = found.select(F.explode("known").alias("m")).select("m.cue", "m.value", "m.kind").where("cue != ''")
    others = found.select(F.explode("other").alias("m")).select("m.cue", "m.value", F.lit(None).cast("int").alias("kind"))
    links = staged(seeds.unionByName(others).groupBy("cue", "value", "kind").agg(F.count("*").alias("n")), "cue-links")
    wide = links.groupBy("cue").agg(F.count("*").alias("values")).where(F.col("values") >= min_seeds)
    everywhere = docs.select(F.explode(F.regexp_extract_all(F.lower(text_or_empty(text_col)), F.lit(CUE), F.lit(0))).alias("cue"))
    total = everywhere.groupBy("cue").agg(F.count("*").alias("total"))
    links = staged(links.join(total.join(wide, "cue").select("cue", "total"), "cue"), "cue-links")
    known, cues = links.where("kind IS NOT NULL").withColumn("trust", F.lit(1.0)), None
    for _ in range(rounds):
        cues = staged(
            known.groupBy("cue", "kind").agg(
                (F.sum(F.col("trust") * F.col("n")) / F.max("total")).alias("trust"), F.count_distinct("value").alias("values")
            ).where((F.col("values") >= min_seeds) & (F.col("trust") >= min_trust)).select("cue", "kind", "trust"),
            "cues",
        )
        if cues.isEmpty():
            break
        unseen = links.where("kind IS NULL").drop("kind")
        values = unseen.join(cues, "cue").groupBy("value", "kind").agg(F.max("trust").alias("trust"))
        known = links.where("kind IS NOT NULL").withColumn("trust", F.lit(1.0)).unionByName(unseen.join(values, "value"))
    return cues


def count_kind(spans: str, kind: int) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """Personal data of every text; one result row per input row.

    Columns: ``_row_key``, ``doc_id``, ``known`` (spans found by their form) and
    ``spans`` (all spans, those found by trusted cues included), by start, then kind.
    Spans count characters from 0, with the end exclusive; ``kind`` is a place in
    :data:`KINDS`, for a span found by a cue that of the data which the cue announces.
    NULL and empty texts hold none. Repeated rows get the same spans, an empty table
    gives an empty result, and other columns of ``docs`` are ignored. ``search`` goes
    to :func:`trusted_cues`.
    """
    found = staged(find_forms(docs, id_col, text_col), "personal-data")
    cues = trusted_cues(docs, found, text_col, **search)
    best = F.max(F.struct("trust", (-F.col("kind")).alias("kind")))
    cues = cues.groupBy("cue").agg((-best["kind"]).alias("kind"))
    more = found.select(ROW, F.explode("other").alias("m")).select(ROW, "m.*").join(cues, "cue").groupBy(ROW).agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("more")
    )
    plain = F.transform("known", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    every = F.when(F.col("more").isNull(), plain).otherwise(F.array_sort(F.concat(plain, "more")))
    return found.join(more, ROW, "left").select(ROW, "doc_id", plain.alias("known"), every.alias("spans"))
