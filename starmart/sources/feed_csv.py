"""Reading delivered feed CSV files: fields bound by header name, every field as text.

Delivered files do not agree on column order, so Spark's CSV reader, which
takes one header for all files and binds by position, cannot read them
together, and with fields that span lines it reads each file in one task.
Instead the files are read as text lines (splittable, so a large file spreads
over many tasks) and:

1. a line begins a record unless an odd number of quotes stands before it in its
   file. Each file split tells how many lines and quotes it has, for both cases of
   how it may begin; a table of one row per split then tells which case holds, and
   the line numbers before it. It is broadcast, like the headers, so the text
   itself isn't shuffled;
2. the lines of a record that spans several are joined where they are read. Only
   the pieces of a record that reaches over the end of a split are brought together;
3. the record on line 1 of each file is its header, parsed into the list of
   column names;
4. every other record is parsed with ``from_csv`` (quotes doubled) and each
   wanted column is taken from the position its name has in that file's
   header, so a column missing from a file reads as null.

Empty fields read as null. A record ends with a line feed, or a carriage return
and a line feed. A quote that is never closed takes in the rest of its file, as
in any CSV reader.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.session import ensure_checkpoint_dir

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _splits(batch: pa.RecordBatch) -> list[tuple[int, int]]:
    """The ranges of a batch's rows that come from one file split each."""
    paths, blocks = batch.column("_path"), batch.column("_block")
    new = pc.or_(pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1]))
    edges = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1).tolist(), len(batch)]
    return [(a, b) for a, b in pairwise(edges) if a < b]


def _quoted_before(odd: np.ndarray, inside: int) -> np.ndarray:
    """Whether each line begins inside quotes (1) or not, and at last whether the line after them does."""
    return np.r_[inside, (inside + np.cumsum(odd)) % 2]


def split_ends(lines: DataFrame) -> DataFrame:
    """One row per file split: its lines, its odd ones, and where its last record begins.

    ``_last0`` and ``_last1`` are that place if the split itself begins outside or
    inside quotes; -1 if no record begins in it. A split is read by one task, in order.
    """
    def summarise(batches):
        split, row = None, None
        for batch in batches:
            odd = batch.column("_odd").to_numpy()
            for a, b in _splits(batch):
                if (here := (batch.column("_path")[a].as_py(), batch.column("_block")[a].as_py())) != split:
                    if split:
                        yield pa.RecordBatch.from_pylist([row])
                    split, row = here, {"_path": here[0], "_block": here[1], "_n": 0, "_quotes": 0, "_last0": -1, "_last1": -1}
                before = _quoted_before(odd[a:b], row["_quotes"] % 2)[:-1]
                for case in (0, 1):
                    begun = np.flatnonzero(before == case)
                    if len(begun):
                        row[f"_last{case}"] = row["_n"] + int(begun[-1])
                row["_n"] += b - a
                row["_quotes"] += int(odd[a:b].sum())
        if split:
            yield pa.RecordBatch.from_pylist([row])

    return lines.select("_path", "_block", "_odd").mapInArrow(
        summarise, "_path string, _block long, _n long, _quotes long, _last0 long, _last1 long")


def records_in_splits(lines: DataFrame) -> DataFrame:
    """The records of lines that know how their split begins, each with the numbers of its first line.

    Those that reach over an end of the split are given in pieces, which aren't
    ``_whole``; ``line_number`` is where the record begins and ``_line`` where the piece does.
    """
    schema = pa.schema([("_path", pa.string()), ("line_number", pa.int64()), ("_line", pa.int64()),
                        ("value", pa.string()), ("_whole", pa.bool_())])

    def join(batches):
        split, at, inside, piece, texts = None, 0, 0, None, []

        def ended(whole):
            return pa.RecordBatch.from_pylist([{**piece, "value": "\n".join(texts), "_whole": whole and piece["_whole"]}], schema)

        for batch in batches:
            path, odd, value = batch.column("_path"), batch.column("_odd").to_numpy(), batch.column("value")
            for a, b in _splits(batch):
                if (here := (path[a].as_py(), batch.column("_block")[a].as_py())) != split:
                    if texts:
                        yield ended(not inside)
                    split, at, inside = here, batch.column("_before")[a].as_py() + 1, batch.column("_inside")[a].as_py()
                    piece, texts = {"_path": here[0], "line_number": batch.column("_carried")[a].as_py(), "_line": at, "_whole": False}, []
                quoted = _quoted_before(odd[a:b], inside)
                begun = np.flatnonzero(quoted[:-1] == 0)
                inside, first = int(quoted[-1]), int(begun[0]) if len(begun) else b - a
                texts.extend(value[a:a + first].to_pylist())
                if len(begun):
                    if texts:
                        yield ended(True)
                    texts = []
                    if inside:  # the last record goes on
                        last, begun = int(begun[-1]), begun[:-1]
                        texts = value[a + last:b].to_pylist()
                        piece = {"_path": here[0], "line_number": at + last, "_line": at + last, "_whole": True}
                    else:
                        last = b - a
                    if len(begun):
                        lists = pa.ListArray.from_arrays(pa.array(np.r_[begun, last] + a, pa.int32()), value)
                        numbers = pa.array(begun + at, pa.int64())
                        yield pa.RecordBatch.from_arrays(
                            [path.take(pa.array(begun + a)), numbers, numbers, pc.binary_join(lists, "\n"),
                             pa.array(np.ones(len(begun), bool))], schema=schema)
                at += b - a
        if texts:
            yield ended(not inside)

    return lines.mapInArrow(join, "_path string, line_number long, _line long, value string, _whole boolean")


def numbered_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the CSV files below ``root`` as text, with its file and the number of its first line."""
    root = root.rstrip("/")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
             .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                     (quotes % 2).cast("long").alias("_odd"), "value"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begins = split_ends(lines).select(
        "_path", "_block", "_quotes", "_last0", "_last1", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        (F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2).alias("_inside"))
    last = F.when(F.col("_inside") == 0, F.col("_last0")).otherwise(F.col("_last1"))
    begins = begins.withColumn("_last", F.when(last >= 0, F.col("_before") + last + 1))
    begins = begins.select("_path", "_block", "_before", "_inside", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"),
                           ((F.col("_inside") == 1) | ((F.col("_inside") + F.col("_quotes")) % 2 == 1)).alias("_torn"))

    def records(splits: DataFrame) -> DataFrame:
        return records_in_splits(lines.join(F.broadcast(splits.drop("_torn")), ["_path", "_block"]))

    # Only splits that begin or end inside a record are read again, for its pieces.
    in_order = F.array_sort(F.collect_list(F.struct("_line", "value")))
    torn = (records(begins.where("_torn")).where("NOT _whole").groupBy("_path", "line_number")
            .agg(F.array_join(F.transform(in_order, lambda x: x["value"]), "\n").alias("value")))
    whole = records(begins).where("_whole").select("_path", "line_number", "value")
    return whole.unionByName(torn).withColumn("value", F.regexp_replace("value", r"\r\z", ""))


def relative_name(path_col, root: str):
    """The part of a file URI after ``root``: the delivered file's name within the landing folder."""
    marker = root.rstrip("/") + "/"
    plain = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    return F.substring_index(plain, marker, -1)


def read_feed_csv(spark: SparkSession, root: str, header_map: dict[str, str] | None = None) -> DataFrame:
    """Feed rows of the CSV files below ``root``, columns matched by header name.

    source_file is the file's path below ``root``; line_number is the line on
    which the record begins, the header being line 1. ``header_map`` maps
    header names to output columns. Files may have any number of columns.
    """
    header_map = header_map or S.FEED_HEADER
    lines = numbered_records(spark, root)
    # One row per file, kept for the count of columns and for the records.
    ensure_checkpoint_dir(spark)
    heads = lines.filter(F.col("line_number") == 1).select("_path", "value").checkpoint()
    commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
    width = 1 + (heads.agg(F.max(commas)).first()[0] or 0)  # of the widest header
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(F.col("value"), schema, CSV_OPTIONS).alias("_record")
    fields = F.array(*[F.col("_record").getField(f"c{i}") for i in range(width)])
    places = heads.select("_path", parsed).select("_path", fields.alias("_names")).select(
        "_path", *[F.array_position("_names", header).cast("int").alias(f"_at_{out}") for header, out in header_map.items()])
    data = (lines.filter(F.col("line_number") > 1).select("_path", "line_number", parsed)
            .select("_path", "line_number", fields.alias("_values")))
    joined = data.join(F.broadcast(places), "_path")

    def column(out: str):
        value = F.when(F.col(f"_at_{out}") > 0, F.element_at("_values", F.col(f"_at_{out}")))
        return F.when(value != "", value)

    return joined.select(
        relative_name(F.col("_path"), root).alias("source_file"),
        "line_number",
        *[column(out).alias(out) for out in header_map.values()])


def read_feed_inferred(spark: SparkSession, root: str, header_map: dict[str, str] | None = None) -> DataFrame:
    """Feed rows with column types inferred from the values, null tokens mapped to null.

    A column whose every value that is not a missing-value token is an
    integer becomes ``bigint``, one whose values are all numbers becomes
    ``double``, and any other column stays text. The decision is one
    aggregation over the data, then a typed projection.
    """
    from starmart.functions import is_null_token

    text = read_feed_csv(spark, root, header_map)
    value_cols = [c for c in text.columns if c not in ("source_file", "line_number")]
    cleaned = text.select("source_file", "line_number",
                          *[F.when(~is_null_token(c), F.col(c)).alias(c) for c in value_cols])
    checks = []
    for c in value_cols:
        present = F.col(c).isNotNull()
        checks.append(F.bool_and(~present | F.col(c).rlike(r"^-?[0-9]+$")).alias(f"{c}__int"))
        checks.append(F.bool_and(~present | F.col(c).rlike(
            r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")).alias(f"{c}__num"))
    kinds = cleaned.agg(*checks).first()
    out = []
    for c in value_cols:
        if kinds[f"{c}__int"]:
            out.append(F.col(c).cast("bigint").alias(c))
        elif kinds[f"{c}__num"]:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return cleaned.select("source_file", "line_number", *out)
