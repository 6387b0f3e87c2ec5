"""CSV landing, export and read-back.

Delivered payroll files are headered CSV whose headers differ in column order,
quoting, case, spacing and byte-order marks. Landing reads every file in one
distributed scan, drops each file's header line, and maps fields to the
canonical columns using that file's own header (looked up from the file
catalogue), so files with different layouts land correctly side by side.

Exports are headered, comma-separated text: values are written exactly (no
trimming), fields holding commas or quotes are quoted with inner quotes
doubled, NULL is an empty field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions import trim_spaces
from salarium.functions.text import header_name
from salarium.sources.layers import new_version

RAW_COLUMNS = ("Employer", "Position", "Gross")

# Where the reader keeps lines whose number of fields is unexpected.
ODD_LINE = "_odd_line"
# A comma outside quotes.
FIELD_END = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Rows in one exported file, at most: a reader parses a file with quoted line breaks whole.
ROWS_PER_FILE = 1_000_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def delivery_catalogue(source_files: DataFrame) -> DataFrame:
    """file_id, file_name and the comparable names of each file's header fields."""
    return source_files.select(
        "file_id",
        "file_name",
        F.transform(F.split("header", ",", -1), header_name).alias("_names"),
    )


def header_width(catalogue: DataFrame, at_least: int = len(RAW_COLUMNS)) -> int:
    """The most fields any catalogued header has (one small aggregate)."""
    widest = catalogue.agg(F.max(F.size("_names"))).first()[0]
    return max(widest or 0, at_least)


def positional_schema(width: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(width))


def csv_lines_reader(reader, width: int, multi_line: bool = False):
    """A CSV reader (batch or stream) that skips each file's header line and reads
    `width` text fields by position, keeping spaces and quotes inside fields.

    Lines with another number of fields are also kept whole, for `map_to_columns` to
    judge. With `multi_line`, quoted fields may hold line breaks."""
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"}
    return (
        reader.options(**options)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .option("columnPruning", "false")
        .option("multiLine", str(multi_line).lower())
        .option("columnNameOfCorruptRecord", ODD_LINE)
        .schema(f"{positional_schema(width)}, {ODD_LINE} string")
    )


def map_to_columns(
    lines: DataFrame,
    catalogue: DataFrame,
    width: int,
    columns: Sequence[str] = RAW_COLUMNS,
    delivery: Column | None = None,
) -> DataFrame:
    """Positional fields to named columns, using the header of the file each line came from.

    Fails on a line of an uncatalogued file, and on one whose fields don't fit its
    header, so that nothing is lost or misread in silence.
    """
    source = F.col("_metadata.file_name") if delivery is None else delivery
    lines = lines.select("*", source.alias("_file"))
    # Where a column stands follows from the header, so it is looked up once for a file and not for each line.
    places = [F.array_position("_names", c.lower()).cast("int").alias(f"_at{i}") for i, c in enumerate(columns)]
    files = catalogue.select("file_id", "file_name", F.size("_names").alias("_fields"), *places)
    # The catalogue has a row per delivered file: Spark broadcasts it only when
    # its measured size is under the broadcast threshold, else it shuffles.
    joined = lines.join(files, F.col("_file") == F.col("file_name"), "left")
    unknown = F.raise_error(F.concat(F.lit("delivered file is not in the catalogue: "), "_file"))
    # The reader keeps a line whole only if it has another number of fields than the
    # schema, so a line that isn't kept has `width` of them.
    shown = F.coalesce(F.col(ODD_LINE), F.lit(f"it has {width} fields"))
    unfit = F.raise_error(F.concat(F.lit("a line doesn't fit the header of "), "_file", F.lit(": "), shown))
    found = F.when(F.col(ODD_LINE).isNull(), F.lit(width)).otherwise(F.size(F.split(ODD_LINE, FIELD_END, -1)))
    file_id = (
        F.when(F.col("file_name").isNull(), unknown.cast("long"))
        .when(found != F.col("_fields"), unfit.cast("long"))
        .otherwise(F.col("file_id").cast("long"))
    )
    fields = F.array(*[F.col(f"_c{i}") for i in range(width)])

    values = [F.when(F.col(f"_at{i}") > 0, F.element_at(fields, F.col(f"_at{i}"))) for i in range(len(columns))]
    return joined.select(file_id.alias("file_id"), *[v.alias(c) for v, c in zip(values, columns)])


def land_raw_csv(
    spark: SparkSession,
    csv_dir: str | list[str],
    source_files: DataFrame,
    columns: Sequence[str] = RAW_COLUMNS,
    multi_line: bool = False,
    delivery: Column | None = None,
) -> DataFrame:
    """All delivered CSV rows as text: file_id plus `columns`, nothing cleaned.

    `csv_dir` is the delivery folder, or a list of files or folders.
    `source_files` lists each delivered file (file_id, file_name, header).
    Header names match `columns` ignoring case, quotes, spaces and a leading
    byte-order mark; a file lacking a column gives NULL there. Empty fields
    land as NULL; every other value, spaces and quotes included, is kept.
    Uncatalogued files and lines that don't fit their header fail the job; set
    `multi_line` for quoted line breaks. `delivery`, an expression over the file
    source's ``_metadata``, gives the catalogued name (default: the file's own).
    """
    catalogue = delivery_catalogue(source_files)
    width = header_width(catalogue)
    lines = csv_lines_reader(spark.read, width, multi_line).option("recursiveFileLookup", "true").csv(csv_dir)
    return map_to_columns(lines, catalogue, width, columns, delivery)


def export_csv(df: DataFrame, path: str, order_by: str | None = None) -> str:
    """Write `df` as headered CSV under `path` (a folder of part files)."""
    if order_by is not None:
        df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    df.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).mode("errorifexists").csv(path)
    return path


def publish_csv(spark: SparkSession, path: str, name: str, schema: str) -> str:
    """Enter the exported files at `path` in the catalogue as a new table of `name`; return the table's own name."""
    table = f"{name}_{new_version()}".lower()
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"} | {"multiLine": "true"}
    types = spark.createDataFrame([], schema).schema
    spark.catalog.createTable(table, path=path, source="csv", schema=types, **options)
    return table


def read_published_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read an export back with declared column types (inferred when no schema is given).

    With `multi_line` (the default), quoted fields may span lines and each
    file is parsed whole by one task; exports are part files of bounded size,
    so that still reads in parallel. Turn it off for large single files
    without line breaks inside values, so they can be split.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_data_dictionary(
    docs: DataFrame, exported: Mapping[str, Sequence[str]], path: str
) -> str:
    """Write (table_name, column_name, description) for every exported column."""
    spark = docs.sparkSession
    wanted = spark.createDataFrame(
        [(t, c, i) for t, cols in exported.items() for i, c in enumerate(cols)],
        "table_name string, column_name string, _i int",
    )
    described = (
        docs.where(F.col("description").isNotNull() & (trim_spaces("description") != ""))
        .groupBy("table_name", "column_name")
        .agg(F.min("description").alias("description"))
    )
    out = wanted.join(described, ["table_name", "column_name"], "left").orderBy("table_name", "_i")
    return export_csv(out.select("table_name", "column_name", "description").coalesce(1), path)
