"""The export-file listing: newest file per source, header checks, name mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.text import strip
from vitalspark.schemas import NUTRIENTS

# Export sources whose files are vendor CSVs.
CSV_SOURCES = ("meals", "workouts", "scale")

# Columns a source's CSV header must name before its rows are loaded.
REQUIRED_COLUMNS = {
    "meals": ("Date", "Meal", "Calories", "Protein (g)", "Carbohydrates (g)", "Fat (g)"),
    "workouts": ("Activity Type", "Date", "Calories"),
    "scale": ("Time of Measurement", "Weight(lb)", "BMI", "Body Fat(%)"),
}

# Vendor header name -> stored column, per source.  Meal nutrients not listed
# here map by rule: lower case with spaces as underscores, when that names a
# stored nutrient.  Names that map to nothing (Meal, Activity Type, Remarks,
# unknown names) give NULL.
HEADER_TARGETS = {
    "meals": {"Date": "date", "Calories": "calories", "Fat (g)": "fat_g",
              "Carbohydrates (g)": "carbohydrates_g", "Protein (g)": "protein_g",
              "Sodium (mg)": "sodium_mg"},
    "workouts": {"Date": "date", "Calories": "calories_burned", "Distance": "distance",
                 "Steps": "steps"},
    "scale": {"Weight(lb)": "weight_lb", "BMI": "bmi", "Body Fat(%)": "body_fat_pct",
              "Fat-free Body Weight(lb)": "fat_free_body_weight_lb",
              "Subcutaneous Fat(%)": "subcutaneous_fat_pct", "Visceral Fat": "visceral_fat",
              "Body Water(%)": "body_water_pct", "Skeletal Muscle(%)": "skeletal_muscle_pct",
              "Muscle Mass(lb)": "muscle_mass_lb", "Bone Mass(lb)": "bone_mass_lb",
              "Protein(%)": "protein_pct", "BMR(kcal)": "bmr_kcal",
              "Metabolic Age": "metabolic_age", "Time of Measurement": "date"},
}


def header_names(header: Column) -> Column:
    """A CSV header line as an array of names, each stripped of white space."""
    return F.transform(F.split(header, ","), strip)


def csv_candidates(export_files: DataFrame, sources=CSV_SOURCES) -> DataFrame:
    """Listing rows that can feed a load: CSV sources with a lower-case ``.csv`` name."""
    return export_files.where(F.col("source").isin(*sources) & F.col("path").endswith(".csv"))


def latest_export_scan(export_files: DataFrame, sources=CSV_SOURCES,
                       keys=("subject_id",)) -> DataFrame:
    """The newest CSV per subject and source, which alone feeds that source's load.

    Newest is the greatest mtime, ties broken by the greater path.  A grouped
    ``max_by`` keeps this one partial-aggregated pass over the listing.
    """
    pick = F.max_by(F.struct("path", "mtime", "header"), F.struct("mtime", "path"))
    return (csv_candidates(export_files, sources)
            .groupBy(*keys, "source").agg(pick.alias("f"))
            .select(*keys, "source", "f.path", F.col("f.mtime").cast("timestamp_ntz").alias("mtime"),
                    "f.header"))


def missing_required(source: Column, header: Column) -> Column:
    """Required names absent from a header, in the listed order (empty if none)."""
    names = header_names(header)
    out = F.lit(None).cast("array<string>")
    for src, required in REQUIRED_COLUMNS.items():
        wanted = F.array(*(F.lit(r) for r in required))
        out = F.when(source == src, F.filter(wanted, lambda r: ~F.array_contains(names, r))) \
            .otherwise(out)
    return out


def missing_columns(export_files: DataFrame) -> DataFrame:
    """Export files whose header lacks columns their source requires."""
    return (export_files.where(F.col("header").isNotNull())
            .select("path", "subject_id", "source",
                    missing_required(F.col("source"), F.col("header")).alias("missing"))
            .where(F.size("missing") > 0))


def header_ok(source: Column, header: Column) -> Column:
    """True when the header names every column its source requires (a NULL
    header names none)."""
    return header.isNotNull() & F.coalesce(F.size(missing_required(source, header)) == 0,
                                           F.lit(False))


# A meal header names the nutrients without a unit in capitalised words: ``Vitamin A`` is ``vitamin_a``.
NUTRIENT_NAMES = {n.replace("_", " ").title(): n for n in NUTRIENTS if n not in HEADER_TARGETS["meals"].values()}


def _target(source: Column, name: Column) -> Column:
    out = F.lit(None).cast("string")
    for src in reversed(CSV_SOURCES):
        mapping = F.create_map(*[F.lit(x) for kv in HEADER_TARGETS[src].items() for x in kv])
        mapped = F.try_element_at(mapping, name)
        if src == "meals":
            nutrients = F.create_map(*[F.lit(x) for kv in NUTRIENT_NAMES.items() for x in kv])
            mapped = F.coalesce(mapped, F.try_element_at(nutrients, name))
        out = F.when(source == src, mapped).otherwise(out)
    return out


def standardize_columns(export_files: DataFrame) -> DataFrame:
    """Every vendor header name seen per source, with the stored column it maps to."""
    names = (export_files.where(F.col("source").isin(*CSV_SOURCES) & F.col("header").isNotNull())
             .select("source", F.explode(header_names(F.col("header"))).alias("header_name"))
             .distinct())
    return names.select("source", "header_name",
                        _target(F.col("source"), F.col("header_name")).alias("target"))


# Vendor folder of an export -> its source.
VENDOR_SOURCES = {"myfitnesspal": "meals", "garmin": "workouts", "fitindex": "scale"}


def plain_path() -> Column:
    """The path a row was read from, with spaces and other signs as they are in the name."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def list_export_files(spark: SparkSession, root: str) -> DataFrame:
    """The export listing of a folder tree: path, subject, source, mtime, size, header.

    Built with the binaryFile source; the header is the first line of a
    ``.csv`` file without a byte-order mark, NULL for other files.
    The source comes from a vendor folder (``myfitnesspal``, ``garmin``,
    ``fitindex``) anywhere in the path, the subject from ``subject_id=<n>``:
    ``<root>/subject_id=<n>/<vendor>/<file>`` for exports and
    ``<root>/subject_id=<n>/<file>.pdf`` for reports.  ``path`` is the
    file's plain name, the same text CSV rows carry.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .withColumn("path", plain_path()))
    vendor = F.regexp_extract("path", "/(" + "|".join(VENDOR_SOURCES) + ")/", 1)
    source = F.lit(None).cast("string")
    for folder, src in VENDOR_SOURCES.items():
        source = F.when(vendor == folder, F.lit(src)).otherwise(source)
    source = F.when(F.lower("path").endswith(".pdf"), F.lit("lab_reports")).otherwise(source)
    head = F.make_valid_utf8(F.substring_index(F.col("content").cast("string"), "\n", 1))
    return files.select(
        "path", F.regexp_extract("path", r"subject_id=(\d+)", 1).try_cast("bigint").alias("subject_id"),
        source.alias("source"), F.col("modificationTime").cast("timestamp_ntz").alias("mtime"),
        F.col("length").alias("size_bytes"),
        F.when(F.lower("path").endswith(".csv"), F.regexp_replace(head, "^\uFEFF|\r$", "")).alias("header"))


# Vendor header name -> column of the raw export rows (meal_log, workout_log,
# scale_readings), which keep the vendor's date text and, for workouts, the
# number text.  Meal nutrients not listed map by the snake-case rule.
RAW_NAMES = {
    "meals": {"Date": "date", "Meal": "meal", "Calories": "calories", "Fat (g)": "fat_g",
              "Carbohydrates (g)": "carbohydrates_g", "Protein (g)": "protein_g",
              "Sodium (mg)": "sodium_mg"},
    "workouts": {"Activity Type": "activity_type", "Date": "date", "Distance": "distance",
                 "Calories": "calories", "Time": "time", "Steps": "steps"},
    "scale": {**{k: v for k, v in HEADER_TARGETS["scale"].items() if v != "date"},
              "Time of Measurement": "time_of_measurement", "Remarks": "remarks"},
}


def raw_name(source: str, header_name: str) -> str | None:
    """Raw-row column of a vendor header name, None for names not carried."""
    mapped = RAW_NAMES[source].get(header_name)
    return NUTRIENT_NAMES.get(header_name) if mapped is None and source == "meals" else mapped


def typed_export_rows(rows: DataFrame, source: str) -> DataFrame:
    """Rows of ``csv_scan`` as the daily rollups take them: scanned text rows with the raw tables' types: meal nutrients and scale
    measures as numbers; dates and workout numbers stay text for the cleaners."""
    from vitalspark.schemas import BODY_DOUBLES, BODY_INTS
    doubles = {"meals": ("calories", *NUTRIENTS), "scale": BODY_DOUBLES}.get(source, ())
    ints = BODY_INTS if source == "scale" else ()
    out = rows
    for c in doubles:
        if c in rows.columns:
            out = out.withColumn(c, F.col(c).try_cast("double"))
    for c in ints:
        if c in rows.columns:
            out = out.withColumn(c, F.col(c).try_cast("int"))
    return out


# Stands after the last field of a line while it is split, to tell how many fields it has.
_END = "\u0001"

# Files up to this size are read as one row each, larger ones line by line.
WHOLE_FILE_BYTES = 32 << 20


def _split_csv(line: Column, most: int) -> Column:
    """A CSV line as a struct of ``most`` text fields and one more for the end mark."""
    fields = ", ".join(f"f{i} string" for i in range(most + 1))
    return F.from_csv(F.concat(line, F.lit("," + _END)), fields, {"escape": '"'})


def _as_array(fields: str, most: int) -> Column:
    return F.array(*(F.col(f"{fields}.f{i}") for i in range(most + 1)))


def _csv_lines(spark: SparkSession, root: str, source: str, largest: int) -> DataFrame:
    """``(export_file, lines)`` of one source's CSV files below ``root``.

    A file up to WHOLE_FILE_BYTES is one row, so that what belongs to a file meets it once and not
    at each line.  The lines of larger files, read if ``largest`` says that there are any, are a row each.
    """
    folders = [folder for folder, src in VENDOR_SOURCES.items() if src == source]

    def read(whole: bool, size: Column) -> DataFrame:
        # Conditions on path and size alone, so that Spark opens no other files.
        return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(root, wholetext=whole)
                .where(F.col("_metadata.file_path").rlike("/(" + "|".join(folders) + ")/") & size)
                .select(plain_path().alias("export_file"), F.make_valid_utf8("value").alias("text")))

    size = F.col("_metadata.file_size")
    files = read(True, size <= WHOLE_FILE_BYTES).select("export_file", F.split("text", "\r\n?|\n").alias("lines"))
    if largest <= WHOLE_FILE_BYTES:
        return files
    return files.unionByName(read(False, size > WHOLE_FILE_BYTES).select("export_file", F.array("text").alias("lines")))


def csv_scan(spark: SparkSession, root: str, listing: DataFrame, source: str) -> DataFrame:
    """Rows of one source's CSV exports below ``root``, columns matched by name.

    ``listing`` is that of ``list_export_files`` or a part of it; only files in it are read into
    rows.  All files are read in one scan, and every line is split by its own file's header, so
    files may differ in their columns and their order.  The result has ``export_file`` (the path),
    ``subject_id`` and all raw columns of the source; those absent from a file are NULL.  Values
    stay text as exported; ``typed_export_rows`` gives them the raw tables' types.

    A line with more or fewer fields than its header, or an open quote, stops the scan.  Blank
    lines and repeated header lines are left out.
    """
    files = csv_candidates(listing, (source,)).where(F.col("header").isNotNull())
    most, largest = files.agg(F.max(F.size(F.split("header", ","))), F.max("size_bytes")).first()
    most = most or 1
    vendor_names = {raw_name(source, name): name for name in (*RAW_NAMES[source], *(NUTRIENT_NAMES if source == "meals" else ()))}
    texts = (_csv_lines(spark, root, source, largest or 0)
             .join(files.select(F.col("path").alias("export_file"), "subject_id", "header"), "export_file")
             .withColumn("names", _split_csv(F.col("header"), most)).withColumn("names", _as_array("names", most)))
    # Places count from 1; a name that the header lacks has place 0.
    places = texts.select("export_file", "subject_id", "header", "lines", F.array_position("names", _END).alias("end"),
                          F.transform("names", strip).alias("names")).withColumn(
        "place", F.struct(*(F.array_position("names", name).cast("int").alias(raw) for raw, name in vendor_names.items())))
    lines = F.filter(F.transform("lines", lambda line: F.regexp_replace(line, "^\uFEFF", "")),
                     lambda line: (F.trim(line) != "") & (line != F.col("header")))
    # Split within explode: a condition on a plain column's fields would split the line again for each of them.
    rows = (places.select("export_file", "subject_id", "end", "place", F.explode(F.transform(lines, lambda line: _split_csv(line, most))).alias("fields"))
            .withColumn("fields", _as_array("fields", most)))
    whole = F.array_position("fields", _END) == F.col("end")
    return (rows.where(F.assert_true(whole, F.concat(F.lit("malformed line in "), "export_file")).isNull())
            .select("export_file", "subject_id", *(F.get("fields", F.col(f"place.{raw}") - 1).alias(raw) for raw in vendor_names)))
