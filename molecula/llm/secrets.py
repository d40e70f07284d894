"""Secrets in texts, and credentials whose parts lie apart.

Assignments, access keys and hexadecimal keys are secrets on their own. A
login name, a long mixed token or a service address is not, but together they
are a credential. Such weak parts are joined with the parts around them by
interval: a part is reported only if the parts that complete it lie within
its scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# kind: pattern, shortest length that counts, group the length is taken of, role.
# Strong kinds are always reported.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               12, 1, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 18, 0, "identifier"),
    "hex": (r"[0-9a-f]+", 16, 0, "secret"),
}
WEAK = {
    "login": (r"(?i:user(?:name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]+", 1, 0, "identifier"),
    "mixed": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{20,}", 20, 0, "secret"),
    "endpoint": (r"(?:https?|jdbc:[a-z]+|postgres|mysql|redis|amqp|s3)://[^\s\"'<>]+", 1, 0, "endpoint"),
}
# Parts that must lie within the scope of a weak one.
COMPLETES = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
# Texts without any of these characters in a row hold no match of a kind.
HINTS = {"hex": "[0-9a-f]{16}", "access": "AKIA", "mixed": "[A-Za-z0-9+/]{20}", "endpoint": "://"}


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """All matches of a pattern as lengths: of the text before, of the match, of its value."""
    lengths = lambda parts: F.transform(parts, F.length)
    found = F.struct(
        F.lit(kind).alias("kind"),
        lengths(F.split(text, pattern, -1)).alias("gaps"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("lengths"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("values"))
    return F.when(text.rlike(HINTS.get(kind, pattern)), found)


def _found(docs: DataFrame, scope: int) -> DataFrame:
    """doc_id, text_hash, n (rows that have both) and spans."""
    text = F.coalesce("text", F.lit(""))
    kinds = {**STRONG, **WEAK}
    none = F.struct(F.lit(None).cast("string").alias("kind"), *(F.array(F.lit(0)).alias(c) for c in ("gaps", "lengths", "values")))
    found = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), F.filter(
        F.array(*(_matches(text, k, p, g) for k, (p, _, g, _) in kinds.items()), none),
        lambda m: m.isNotNull()).alias("found"))
    own = ["doc_id", "text_hash"]
    single = found.groupBy(*own).agg(F.count("*").alias("n"), F.first("found").alias("found"))
    before = Window.partitionBy(*own, "kind").orderBy("at")
    parts = (single.select(*own, "n", F.explode("found").alias("m"))
             .select(*own, "n", "m.kind", F.posexplode(F.arrays_zip("m.gaps", "m.lengths", "m.values")).alias("at", "m"))
             .where("m.lengths is not null")
             .withColumn("end", F.sum(F.col("m.gaps") + F.col("m.lengths")).over(before)))
    of = lambda i: F.coalesce(*(F.when(F.col("kind") == k, F.lit(v[i] if i < 4 else n)) for n, (k, v) in enumerate(kinds.items())))
    parts = (parts.where(F.col("kind").isNull() | (F.col("m.values") >= of(1)))
             .select(*own, "n", "kind", of(4).alias("rank"), of(3).alias("role"),
                     (F.col("end") - F.col("m.lengths")).alias("start"), "end"))
    near = Window.partitionBy(*own).orderBy("start").rangeBetween(-scope, scope)
    roles = sorted(COMPLETES)
    for role in roles:
        parts = parts.withColumn(f"near_{role}", F.max(F.col("role") == role).over(near))
    complete = F.coalesce(*(F.when(F.col("role") == r, F.array_min(F.array(*(F.col(f"near_{c}") for c in COMPLETES[r]))))
                            for r in roles), F.lit(False))
    strong = F.col("kind").isin(*STRONG)
    span = F.when(strong | complete, F.struct("start", "rank", "kind", "end", strong.alias("strong")))
    return (parts.groupBy(*own).agg(F.first("n").alias("n"), F.array_sort(F.collect_list(span)).alias("spans"))
            .withColumn("spans", F.transform("spans", lambda s: s.dropFields("rank"))))


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Finds the secrets of every document.

    Matches of each kind are leftmost and do not overlap; positions count code
    points, ends are exclusive. Weak parts are reported where the parts that
    COMPLETES asks for start within `scope` characters of them. A null or
    empty text has no secrets. Only the matches' lengths leave the scan, and
    they meet by document, so rows that repeat a document and its text are
    searched once and returned as often as they occur.

    Returns one row per input row: doc_id, spans (array of start, kind, end,
    strong; by start, then kind as listed above).
    """
    return (_found(docs, scope).select("doc_id", "spans", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("i"))
            .drop("i"))


def mask_secrets(docs: DataFrame, mask: str = "<secret>", scope: int = 200) -> DataFrame:
    """`docs` with every span that `find_secrets` reports replaced by `mask`.

    Spans that overlap become one. All rows and columns stay as they are
    otherwise.
    """
    found = (_found(docs, scope).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_text"), F.posexplode("spans").alias("place", "span")))
    before = Window.partitionBy("found_id", "found_text").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("span.end").over(before), F.lit(0))
    spans = (found.select("found_id", "found_text", "place", F.col("span.start").alias("start"), F.col("span.end").alias("end"), covered.alias("at"))
             .groupBy("found_id", "found_text")
             .agg(F.array_sort(F.collect_list(F.when(F.col("start") >= F.col("at"), F.struct("at", "start")))).alias("gaps"), F.max("end").alias("last")))
    text = F.col("row.text")

    def joined(code_points: Column) -> Column:
        """The text between the spans. Four bytes a character make every place in it quick to reach."""
        part = lambda a, b: F.decode(F.substring(code_points, (4 * a + 1).cast("int"), (4 * (b - a)).cast("int")), "UTF-32")
        return F.concat(F.array_join(F.transform("gaps", lambda gap: F.concat(part(gap["at"], gap["start"]), F.lit(mask))), ""),
                        part(F.col("last"), F.length(code_points) / 4))

    masked = F.get(F.transform(F.array(F.encode(text, "UTF-32")), joined), F.lit(0))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_text"))
    return (rows.join(spans, same, "left")
            .select(F.col("row").withField("text", F.when(F.col("gaps").isNull(), text).otherwise(masked)).alias("row"))
            .select("row.*"))
