"""File sources: JSON lines, delimited text, gzip parts, raw text, Parquet, file listings.

Each reader is the plain Spark reader with the options the warehouse loads
need; a declared schema is preferred everywhere, because inference costs an
extra pass over the data and silently changes types between loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_json(spark: SparkSession, glob: str, schema: str | None = None) -> DataFrame:
    """JSON lines under a (multi-level) glob such as `song_data/*/*/*/*.json`."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(glob)


def scan_json_tree(spark: SparkSession, root: str, pattern: str = "*.json", schema: str | None = None) -> DataFrame:
    """Every file matching `pattern` at any depth under `root`."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    if schema:
        reader = reader.schema(schema)
    return reader.json(root)


def scan_json_any_case(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """JSON lines at any depth under `root`, whose keys may differ from the columns in letter case.

    Unknown keys drop out.  Of a key that a line spells in several ways, one counts.  Values
    are converted afterwards, so that a bad one becomes null and never fails the load.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(root).where(F.trim("value") != "")
    entries = F.transform(
        F.map_entries(F.from_json("value", "map<string,string>")), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))
    )

    def value_of(name: str) -> Column:
        return F.get(F.filter("_entries", lambda e: e["key"] == name.lower()), F.lit(0))["value"]

    columns = [value_of(f.name).try_cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]
    return lines.select(entries.alias("_entries")).select(*columns)


def scan_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text with every column read as a string (types are applied later with try_cast)."""
    return spark.read.option("header", header).option("sep", sep).option("quote", '"').option("escape", '"').csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text with inferred types (an extra pass over the input)."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text against a declared schema; unparsable values become null."""
    return spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", "PERMISSIVE").csv(path)


def stage_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", skip_lines: int = 1) -> DataFrame:
    """Delimited files loaded by position, skipping the first `skip_lines` lines of every file.

    Lines are numbered within their file (line order inside a file is kept
    when a file is read as one unit), then parsed with `from_csv`.
    """
    if skip_lines <= 1:
        return scan_csv_typed(spark, path, schema, sep, header=skip_lines == 1)
    raw = spark.read.text(path, wholetext=True)
    lines = raw.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    kept = lines.filter((F.col("pos") >= skip_lines) & (F.col("line") != ""))
    return kept.select(F.from_csv("line", schema, {"sep": sep}).alias("r")).select("r.*")


NULL_MARK = "\\N"


def scan_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text loaded by position, whatever the header line of each file says.

    Quoted fields may hold separators, line breaks and doubled quotes.  A field \\N, or an
    empty one without quotes, is null; a quoted empty one is empty text.  Text that begins
    with a backslash is written with one more.  Values that don't fit their type give null.
    """
    fields = StructType.fromDDL(schema)
    texts = StructType([StructField(f.name, StringType()) for f in fields])
    reader = spark.read.schema(texts).option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
    raw = reader.option("multiLine", True).option("lineSep", "\n").option("nullValue", NULL_MARK).csv(path)

    def value(f: StructField) -> Column:
        text = F.col(f"`{f.name}`")
        return F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text).try_cast(f.dataType).alias(f.name)

    return raw.select(*map(value, fields))


def scan_gzip_parts(
    spark: SparkSession, prefix: str, schema: str, sep: str = ",", header: bool = False, partitions: int | None = None
) -> DataFrame:
    """All gzip parts under a prefix, read in parallel (one task per part) as `scan_delimited` reads them.

    A single gzip file cannot be split, so a lone file is read by one task;
    `partitions` then spreads the rows before further work.
    """
    df = scan_delimited(spark, prefix + "*", schema, sep, header)
    return df.repartition(partitions) if partitions else df


# An element of a brace list: in quotes, with a backslash before quotes and backslashes, or plain.
LIST_ELEMENT = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,{}"]++'


def brace_list(c: str) -> Column:
    """A list written as {a,b,"c, d"} -> its elements.  {} is an empty list, and null stays null."""
    written = F.regexp_extract_all(F.col(c), F.lit(LIST_ELEMENT), F.lit(0))

    def element(text: Column) -> Column:
        inner = F.regexp_replace(F.substring(text, F.lit(2), F.length(text) - 2), r"(?s)\\(.)", "$1")
        return F.when(text.startswith('"'), inner).when(text != "NULL", text)

    return F.transform(written, element)


def scan_csv_arrays(spark: SparkSession, path: str, schema: str, array_cols: Sequence[str], sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text (see `scan_delimited`) whose `array_cols` are text columns written as lists in braces."""
    return scan_delimited(spark, path, schema, sep, header).withColumns({c: brace_list(c) for c in array_cols})


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (gzip decompressed transparently), column `value`."""
    return spark.read.text(path)


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Parquet, with partition columns recovered from folder names."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A table from local records (small reference lists only)."""
    return spark.createDataFrame(list(rows), schema)


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """The files under `root` (any depth) matching `pattern`: path, size and modification time.

    Only metadata columns are selected, so file contents are never read.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    return df.select("path", "length", "modificationTime")


def struct_fields(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Project nested fields by dotted path, e.g. {'title': 'data.title'}; also reads
    a field across an array of structs ('pos.result' gives an array)."""
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


def map_to_columns(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """One column per map key; a missing key gives null."""
    return df.withColumns({k: F.try_element_at(F.col(col), F.lit(k)) for k in keys})
