"""Document fingerprints that add up over paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two. So the order of paragraphs
does not matter, and a paragraph is inserted or deleted by adding or subtracting
its vector. The vector has two parts: numbers hashed from the whole paragraph,
which decide equality, and 64 counters hashed from its phrases, by which two
fingerprints tell how much text their documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_triage.llm.staging import Workspace
from telemetry_triage.sources.tables import read_table

LANES = 64
#: Phrases end after punctuation and after words in these letters, or in any letter beyond ASCII. The
#: text itself sets their ends, so an edit changes only the phrases that it touches.
PHRASE_END = r"(?<=[\p{Punct}st]|[^\p{ASCII}])\s+"
LOW_HALF = 0xFFFFFFFF


def paragraph_sums(texts: DataFrame, *keys: str) -> DataFrame:
    """Sum the vectors of each text's paragraphs: columns ``keys``, ``phrases``, ``exact``, ``lanes``.

    ``texts`` has one row per document with a non-null ``text``. The sums are
    plain additions, so those of several texts or paragraphs can be added too.
    """
    paragraphs = texts.select(*keys, F.explode(F.split("text", "\n")).alias("paragraph"))
    phrases = paragraphs.select(*keys, "paragraph", F.posexplode(F.split("paragraph", PHRASE_END)).alias("nth", "phrase"))
    whole = [F.when(F.col("nth") == 0, F.xxhash64(F.lit(seed), "paragraph")).otherwise(0) for seed in (1, 2)]
    hashed = phrases.select(*keys, (F.col("phrase") != "").cast("long").alias("one"), *[
        h.alias(f"whole{i}") for i, h in enumerate(whole)], F.when(
            F.col("phrase") != "", F.xxhash64("phrase")).otherwise(0).alias("bits"))
    # Two 32-bit halves are summed apart, so that no sum can overflow.
    exact = [F.sum(half) for i in (0, 1) for half in (
        F.col(f"whole{i}").bitwiseAND(LOW_HALF), F.shiftrightunsigned(f"whole{i}", 32))]
    pairs = [F.sum(F.shiftrightunsigned("bits", k).bitwiseAND(F.lit(1 | 1 << 32))) for k in range(LANES // 2)]
    sums = hashed.groupBy(*keys).agg(
        F.sum("one").alias("phrases"), *[e.alias(f"exact{i}") for i, e in enumerate(exact)],
        *[p.alias(f"pair{k}") for k, p in enumerate(pairs)])
    lanes = [lane for k in range(LANES // 2) for lane in (
        F.col(f"pair{k}").bitwiseAND(LOW_HALF), F.shiftrightunsigned(f"pair{k}", 32))]
    return sums.select(*keys, "phrases", F.array(*[F.col(f"exact{i}").bitwiseAND(LOW_HALF) for i in range(4)]).alias(
        "exact"), F.array(*lanes).alias("lanes"))


def fingerprint_text(phrases: Column, exact: Column, lanes: Column) -> Column:
    """The fingerprint in hexadecimal: paragraph sums modulo 2^32, counters modulo 2^16."""
    wide = F.transform(F.concat(F.array(phrases.bitwiseAND(LOW_HALF)), exact), lambda x: F.lpad(F.hex(x), 8, "0"))
    narrow = F.transform(lanes, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFF)), 4, "0"))
    return F.lower(F.concat(F.array_join(wide, ""), F.array_join(narrow, "")))


def likeness(a: str, b: str) -> Column:
    """Share of common phrases by two fingerprints, 0 to 1; equal ones give 1.

    A counter holds how many phrases have a certain hash bit. Its excess over
    half of them is a random projection of the phrase counts, so the mean
    squares of excesses and of their differences estimate the sizes of the two
    documents and of what they do not share.
    """
    def excess(side: str) -> Column:
        return F.transform(f"{side}.lanes", lambda x: 2 * x - F.col(f"{side}.phrases"))

    def squares(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))

    apart = squares(F.zip_with(excess(a), excess(b), lambda x, y: x - y))
    size = squares(excess(a)) + squares(excess(b))
    same = (F.col(f"{a}.exact") == F.col(f"{b}.exact")) & (F.col(f"{a}.phrases") == F.col(f"{b}.phrases"))
    return F.when(same, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / size))


def following_rows(rows: DataFrame, work: Workspace) -> DataFrame:
    """Add to ``rows`` (doc_id, row, ...) the row's ``place`` and ``next``, the row and place of the one after.

    Rows are ordered by doc_id, null first, then by ``row``; after the last comes
    the first. They are sorted in ranges; one row per range carries its first row
    over to the range before.
    """
    ranged = work.store(rows.repartitionByRange("doc_id", "row").withColumn("range", F.spark_partition_id()), "ids")
    in_range = Window.partitionBy("range").orderBy("doc_id", "row")
    placed = ranged.withColumn("place", F.shiftleft(F.col("range").cast("long"), 40) + F.row_number().over(in_range))
    here = F.struct("row", "place")
    first = placed.groupBy("range").agg(F.min_by(here, "place").alias("first"))
    after = first.select("range", F.coalesce(F.lead("first").over(Window.orderBy("range")), F.min_by("first", "range").over(
        Window.partitionBy())).alias("after"))
    return placed.withColumn("within", F.lead(here).over(in_range)).join(after, "range").select(
        *rows.columns, "place", F.coalesce("within", "after").alias("next"))


def compare_with_edits(docs: DataFrame, work: Workspace, row: Column | None = None) -> DataFrame:
    """Fingerprint every document and an edited version of it.

    The edit replaces the last quarter of a text by as many characters from the
    beginning of the next document. One row per row of ``docs``: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A
    null text counts as empty. Rows that repeat a doc_id follow each other by
    ``row``, a column of ``docs`` that tells rows apart and is the same on every
    reading; without it, the rows are numbered and stored first. A null doc_id
    comes before all others.
    """
    if row is None:
        docs = work.store(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "rows")
        row = F.col("row")
    rows = docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    order = work.store(following_rows(rows.select("doc_id", "row", quarter.alias("wanted")), work), "order")
    texts = rows.select("row", "text")
    ends = order.select(F.col("row").alias("edited_row"), "wanted", F.col("next.row").alias("row")).join(texts, "row").select(
        F.col("edited_row").alias("row"), F.substring("text", F.lit(1), F.col("wanted")).alias("end"))
    both = texts.join(ends, "row").join(order, "row").select(
        "doc_id", "place", F.col("next.place").alias("next_place"), "text", F.concat(F.substring(
            "text", F.lit(1), F.length("text") - quarter), "end").alias("edited"))
    versions = both.select("doc_id", "place", "next_place", F.length("text").cast("long").alias("n_chars"), F.sha2(
        "edited", 256).alias("edited_sha256"), F.inline(F.array(F.struct(F.lit(False).alias("is_edit"), "text"), F.struct(
            F.lit(True).alias("is_edit"), F.col("edited").alias("text")))))
    sums = work.store(paragraph_sums(
        versions, "place", "next_place", "doc_id", "n_chars", "edited_sha256", "is_edit"), "sums")
    own, edited = sums.where(~F.col("is_edit")).alias("own"), sums.where("is_edit").alias("edited")
    following = sums.where(~F.col("is_edit")).alias("following")
    return own.join(edited, F.col("own.place") == F.col("edited.place")).join(
        following, F.col("own.next_place") == F.col("following.place")).select(
        "own.doc_id", "own.n_chars", "own.edited_sha256",
        *[fingerprint_text(*(F.col(f"{side}.{c}") for c in ("phrases", "exact", "lanes"))).alias(name)
          for side, name in (("own", "fingerprint"), ("edited", "edited_fingerprint"))],
        likeness("own", "edited").alias("near_edited"), likeness("own", "following").alias("near_next"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edits and neighbours."""
    place_in_files = F.struct("_metadata.file_path", "_metadata.row_index")
    return compare_with_edits(read_table(spark, tables_dir, "documents"), Workspace(spark, "fingerprints"), place_in_files)
