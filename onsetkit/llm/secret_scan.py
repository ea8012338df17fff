"""Secrets in texts: known forms, and strings that pass for random.

Known forms are assignments to names like ``password``, access keys and long hex
strings.  Beyond them, every long run of encoding characters is put to a battery
of randomness tests: its encoding is inferred (hex, base32 or base64), and tests
of uniform symbols, of runs and of serial correlation ask whether it could be
random in that encoding.  Ordinary words and identifiers fail.  Which failures
count is decided by false-discovery control within each class of lengths, as
short strings give weaker evidence than long ones; what doesn't fail is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, stored

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Symbols of each encoding in the order of their values; url-safe base64 is read as plain base64.
ENCODINGS = {"hex": DIGITS + "abcdef", "base32": UPPER + "234567", "base64": UPPER + LOWER + DIGITS + "+/"}

#: Share of truly random strings among those set aside as ordinary text.
FALSE_DISCOVERIES = 0.01
#: P-values are counted in bins of a tenth of a power of ten, down to 1e-60.
BINS_PER_POWER, LOWEST_POWER = 10, 60


def _matches(text: Column, pattern: str, kind: int, fits=None) -> Column:
    """An array of all matches: kind, i, gap (code points since the last match), value, fits."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    made = lambda parts, found, good: F.transform(found, lambda v, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.char_length(F.get(parts, i)).alias("gap"), v.alias("value"), good(i).alias("fits")))
    if fits is None:
        found = made(F.split(text, pattern, -1), values, lambda i: F.lit(True))
    else:
        inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
        found = made(F.split(text, pattern, -1), values, lambda i: fits(F.get(inner, i)))
    return F.when(text.rlike(pattern), found)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by a logistic curve."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.least(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z, F.lit(600.0))))


def randomness(strings: DataFrame) -> DataFrame:
    """``strings`` (a column ``value``) with the encoding and p_random: the
    p-value of the hypothesis that the value is random in that encoding.

    Three tests are combined by the smallest p-value times three: a chi-squared
    test that symbols are equally frequent, and two-sided tests of the number of
    runs above and below the middle symbol and of the correlation of neighbours."""
    bare = F.translate(F.regexp_replace("value", "=+$", ""), "-_", "+/")
    encoding = (F.when(bare.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(bare.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64"))
    df = strings.withColumn("encoding", encoding).withColumn("_s", F.when(F.col("encoding") == "hex", F.lower(bare)).otherwise(bare))
    alphabet = F.element_at(F.create_map(*[F.lit(x) for kv in ENCODINGS.items() for x in kv]), F.col("encoding"))
    df = df.withColumns({"_a": alphabet, "_n": F.char_length("_s").cast("double")}).withColumn("_m", F.char_length("_a").cast("double"))
    number = lambda c: c.cast("double")
    squares = F.aggregate(F.split("_a", ""), F.lit(0.0), lambda t, c: t + F.pow(
        F.when(c == "", 0.0).otherwise(number(F.char_length("_s") - F.char_length(F.replace(F.col("_s"), c, F.lit(""))))), F.lit(2.0)))
    # Values of the symbols around their mean, so that the middle lies at 0.
    codes = F.transform(F.filter(F.split("_s", ""), lambda c: c != ""), lambda c: number(F.instr("_a", c)) - (F.col("_m") + 1) / 2)
    df = df.withColumns({"_sq": squares, "_v": codes})
    pairs = F.slice(F.zip_with("_v", F.slice("_v", 2, F.greatest(F.size("_v") - 1, F.lit(1))), lambda a, b: F.struct(a.alias("a"), b.alias("b"))), 1, F.greatest(F.size("_v") - 1, F.lit(1)))
    df = df.withColumn("_pairs", pairs)
    total = lambda f: F.aggregate("_pairs", F.lit(0.0), lambda t, p: t + F.coalesce(f(p), F.lit(0.0)))
    df = df.withColumns({
        "_changes": total(lambda p: F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0)),
        "_products": total(lambda p: p["a"] * p["b"]),
    })
    n, m, steps = F.col("_n"), F.col("_m"), F.greatest(F.col("_n") - 1, F.lit(1.0))
    chi = (m / n * F.col("_sq") - n - (m - 1)) / F.sqrt(2 * (m - 1) * steps / n)
    runs = F.abs(F.col("_changes") - steps / 2) / F.sqrt(steps / 4)
    serial = F.abs(F.col("_products")) / (F.sqrt(steps) * (m * m - 1) / 12)
    p = F.least(_upper_tail(chi), 2 * _upper_tail(runs), 2 * _upper_tail(serial)) * 3
    return df.withColumn("p_random", F.least(p, F.lit(1.0))).drop("_s", "_a", "_n", "_m", "_sq", "_v", "_pairs", "_changes", "_products")


def _pass_for_random(tested: DataFrame, rate: float) -> DataFrame:
    """Rows of ``tested`` that aren't set aside as ordinary text.

    By the procedure of Benjamini and Hochberg in each class of lengths (doubling
    from class to class), over a histogram of p-values instead of their ranks."""
    size_class = F.floor(F.log2(F.char_length("value").cast("double"))).alias("size_class")
    p_bin = F.least(F.floor(-F.log10(F.greatest("p_random", F.lit(1e-300))) * BINS_PER_POWER), F.lit(LOWEST_POWER * BINS_PER_POWER)).alias("p_bin")
    binned = tested.select("*", size_class, p_bin)
    counts = binned.groupBy("size_class", "p_bin").agg(F.count(F.lit(1)).alias("n"))
    rank = F.sum("n").over(Window.partitionBy("size_class").orderBy(F.desc("p_bin")))
    tests = F.sum("n").over(Window.partitionBy("size_class"))
    highest = F.pow(F.lit(10.0), -F.col("p_bin") / BINS_PER_POWER)
    rejected = (counts.select("size_class", "p_bin", rank.alias("rank"), tests.alias("tests"))
                .where(highest <= F.lit(rate) * F.col("rank") / F.col("tests"))
                .groupBy("size_class").agg(F.min("p_bin").alias("from_bin")))
    return binned.join(F.broadcast(rejected), "size_class", "left").where(
        F.col("from_bin").isNull() | (F.col("p_bin") < F.col("from_bin"))).drop("size_class", "p_bin", "from_bin")


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets in each text of ``docs`` (doc_id, text).

    Returns a row for each input row: doc_id and spans, an array of (start, kind,
    end) in code points, the end exclusive, in order.  A null or empty text has
    none.  Repeated rows are scanned separately, but the string statistics
    include each of them.  An empty table gives no rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = F.concat(*[F.coalesce(a, F.array().cast("array<struct<kind:int,i:int,gap:int,value:string,fits:boolean>>")) for a in (
        _matches(text, ASSIGN, 0, lambda secret: F.char_length(secret) >= 6), _matches(text, ACCESS, 1), _matches(text, HEX, 2), _matches(text, CANDIDATE, 3))])
    found = stored(docs.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", F.explode_outer(kinds).alias("x"))
                   .select("doc_id", "row", "x.*"), "secrets")
    before = Window.partitionBy("row", "kind").orderBy("i")
    placed = found.withColumn("end", F.sum(F.col("gap") + F.char_length("value")).over(before)).withColumn("start", F.col("end") - F.char_length("value"))
    placed = stored(placed.where(F.col("fits")), "secret-spans")
    strings = randomness(placed.where(F.col("kind") == 3))
    spans = placed.where(F.col("kind") < 3).unionByName(_pass_for_random(strings, false_discoveries).select(*placed.columns))
    span = F.struct(F.col("start"), "kind", F.col("end"))
    return (
        found.select("doc_id", "row").distinct()
        .join(spans.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans")), "row", "left")
        .select("doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans"))
    )


def find_secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, a digest of the known forms and all spans."""
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
