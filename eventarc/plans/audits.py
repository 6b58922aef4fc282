"""Audits of what an earlier run stored and published.

Inputs are the store listing (``archive_objects``, with fetched bodies), the
receipt topic (``receipts``) and the settings history. Object names are
matched to receipts through the name prefix the settings in force imply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventarc import storage
from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.functions.decode import strict_json_column
from eventarc.functions.emissions import without_early_emissions
from eventarc.operators import routing
from eventarc.sources import tables


def client_from_object_name(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Client of each stored object by the archive's own name-parsing rule."""
    objects = tables.read_archive_objects(spark, data_dir)
    return objects.select("bucket", "object_name",
                          layout.client_from_object_name(F.col("object_name"), settings.key_delimiter).alias("client"))


def object_lines(objects: DataFrame) -> DataFrame:
    """One row per line of each non-empty body, numbered from 1.

    A final newline ends the last line; empty lines between newlines are
    rows with an empty line.
    """
    parts = F.split(F.col("body"), "\n", -1)
    n_lines = F.size(parts) - F.when(F.col("body").endswith("\n"), 1).otherwise(0)
    lines = (objects.filter(F.col("body").isNotNull() & (F.col("body") != ""))
             .select("bucket", "object_name", F.slice(parts, 1, n_lines).alias("_lines")))
    return lines.select("bucket", "object_name", F.posexplode("_lines").alias("_pos", "line")).select(
        "bucket", "object_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def archive_read_lines(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored objects read back as one row per archived line, with a strict-JSON flag."""
    lines = object_lines(tables.read_archive_objects(spark, data_dir))
    return lines.withColumn("valid_json", strict_json_column(F.col("line")))


def double_archived_lines(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Non-empty lines stored two or more times in the same object."""
    lines = object_lines(tables.read_archive_objects(spark, data_dir)).filter(F.col("line") != "")
    return (lines.groupBy("bucket", "object_name", "line")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
            .filter(F.col("n_copies") > 1))


def object_size_check(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Objects whose listed size differs from the UTF-8 bytes of the fetched body."""
    objects = tables.read_archive_objects(spark, data_dir).filter(F.col("body").isNotNull())
    checked = objects.withColumn("body_bytes", layout.utf8_bytes(F.col("body")))
    return (checked.filter(F.col("size_bytes") != F.col("body_bytes"))
            .select("bucket", "object_name", "size_bytes", "body_bytes",
                    (F.col("size_bytes") - F.col("body_bytes")).alias("diff_bytes")))


# folder / yyyyMMdd / rawlog. yyyyMMdd _ HHmmss . key . writer tag
_LAYOUT = r"^([^/]+)/([0-9]{8})/rawlog\.([0-9]{8})_([0-9]{6})\.([^/]+)\.([^./]+)$"


def conforms(name: Column, delimiter: str = "_") -> Column:
    """Whether an object name follows the archive layout (valid date and time, keyed, tagged)."""
    day = F.regexp_extract(name, _LAYOUT, 2)
    slot_day = F.regexp_extract(name, _LAYOUT, 3)
    clock = F.regexp_extract(name, _LAYOUT, 4)
    key = F.regexp_extract(name, _LAYOUT, 5)
    parsed = F.try_to_timestamp(F.concat(day, clock), F.lit("yyyyMMddHHmmss"))
    delimiters = F.length(key) - F.length(F.replace(key, F.lit(delimiter), F.lit("")))
    return (F.coalesce(F.regexp_like(name, F.lit(_LAYOUT)), F.lit(False)) & (day == slot_day)
            & parsed.isNotNull()
            & (F.date_format(parsed, "yyyyMMddHHmmss") == F.concat(day, clock))
            & (delimiters >= 2 * F.length(F.lit(delimiter))))


def nonconforming_objects(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored objects whose names do not follow the archive layout."""
    objects = tables.read_archive_objects(spark, data_dir)
    return (objects.filter(~conforms(F.col("object_name"), settings.key_delimiter))
            .select("bucket", "object_name", "size_bytes", F.col("body").isNotNull().alias("has_body")))


def client_storage_usage(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Objects and listed bytes per bucket and client parsed from the name."""
    named = tables.read_archive_objects(spark, data_dir).withColumn(
        "client", layout.client_from_object_name(F.col("object_name"), settings.key_delimiter))
    return (named.groupBy("bucket", "client")
            .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").alias("size_bytes"),
                 F.count(F.when(F.col("body").isNull(), 1)).alias("n_unfetched"),
                 F.min("last_modified").alias("first_modified"), F.max("last_modified").alias("last_modified")))


def client_attribution_audit(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored objects whose bucket differs from the one today's routing map gives their name."""
    named = tables.read_archive_objects(spark, data_dir).select(
        "bucket", "object_name",
        layout.client_from_object_name(F.col("object_name"), settings.key_delimiter).alias("client"))
    routed = routing.lookup_bucket(named.withColumnRenamed("bucket", "stored_bucket"), "client",
                                   tables.read_routes(spark, data_dir), settings, bucket_col="expected_bucket")
    return (routed.filter(~F.col("stored_bucket").eqNullSafe(F.col("expected_bucket")))
            .select(F.col("stored_bucket").alias("bucket"), "object_name", "client", "expected_bucket", "matched"))


def receipt_windows(receipts: DataFrame, config_versions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct receipt keys with their window, settings version and expected object-name prefix."""
    infos = routing.versions(config_versions, settings)
    delim = settings.window_delimiter
    keys = receipts.groupBy("windowed_key").agg(F.count(F.lit(1)).alias("n_receipts"))
    window_text = F.substring_index(F.col("windowed_key"), delim, -1)
    group_key = F.expr(f"substring(windowed_key, 1, length(windowed_key) - length(substring_index("
                       f"windowed_key, '{delim}', -1)) - {len(delim)})")
    start = F.to_timestamp(F.substring_index(window_text, "-", 1), layout.STAMP)
    end = F.to_timestamp(F.substring_index(window_text, "-", -1), layout.STAMP)
    parsed = keys.select("windowed_key", "n_receipts", group_key.alias("group_key"), start.alias("window_start"),
                         end.alias("window_end"))
    versioned = parsed.withColumn("version", routing.version_at(F.col("window_end"), infos))
    folder = routing.version_field(F.col("version"), infos, "folder")
    slot_start = layout.floor_time(F.col("window_start"), routing.version_field(F.col("version"), infos,
                                                                                "slot_seconds"))
    prefix = F.concat(folder, F.lit("/"), F.date_format(slot_start, layout.DAY), F.lit("/rawlog."),
                      layout.stamp(slot_start), F.lit("."), layout.safe_key(F.col("group_key")), F.lit("."))
    return versioned.withColumn("expected_prefix", prefix)


def object_prefix(name: Column) -> Column:
    """Object name up to and including its last '.'; the rest holds no '.'."""
    return F.substr(name, F.lit(1), F.when(F.contains(name, F.lit(".")), F.length(name) - F.length(F.substring_index(name, ".", -1))).otherwise(0))


def reconcile_receipts_objects(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whether each published receipt has its stored object under the settings then in force."""
    windows = receipt_windows(tables.read_receipts(spark, data_dir), tables.read_config_versions(spark, data_dir),
                              settings)
    objects = (tables.read_archive_objects(spark, data_dir)
               .select(object_prefix(F.col("object_name")).alias("expected_prefix"))
               .filter(F.col("expected_prefix") != "")
               .groupBy("expected_prefix").agg(F.count(F.lit(1)).alias("n_objects")))
    joined = windows.join(objects, "expected_prefix", "left")
    n_objects = F.coalesce(F.col("n_objects"), F.lit(0).cast("long"))
    return joined.select("windowed_key", "n_receipts", "version", "expected_prefix", n_objects.alias("n_objects"),
                         (n_objects > 0).alias("found"))


def object_receipt_coverage(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Receipt keys and receipt rows pointing at each stored object."""
    windows = receipt_windows(tables.read_receipts(spark, data_dir), tables.read_config_versions(spark, data_dir),
                              settings)
    per_prefix = windows.groupBy("expected_prefix").agg(F.count(F.lit(1)).alias("n_windows"),
                                                        F.sum("n_receipts").alias("n_receipts"))
    objects = tables.read_archive_objects(spark, data_dir).select(
        "bucket", "object_name", object_prefix(F.col("object_name")).alias("expected_prefix"))
    joined = objects.join(per_prefix, "expected_prefix", "left")
    zero = F.lit(0).cast("long")
    return joined.select("bucket", "object_name", F.coalesce("n_windows", zero).alias("n_windows"),
                         F.coalesce("n_receipts", zero).alias("n_receipts"))


def receipt_final_lengths(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Final and largest payload length per receipt key, flagging re-emitted windows."""
    receipts = tables.read_receipts(spark, data_dir).withColumn("_len", F.trim(F.col("value")).cast("long"))
    return (receipts.groupBy("windowed_key")
            .agg(F.count(F.lit(1)).alias("n_receipts"), F.countDistinct("_len").alias("n_values"),
                 F.max_by("_len", F.struct("ts", "seq")).alias("final_length"), F.max("_len").alias("max_length"))
            .withColumn("re_emitted", F.col("n_values") > 1))


def receipt_emission_delay(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Delay from window end to the first receipt of each receipt key."""
    receipts = tables.read_receipts(spark, data_dir)
    window_text = F.substring_index(F.col("windowed_key"), settings.window_delimiter, -1)
    per_key = receipts.groupBy("windowed_key").agg(F.count(F.lit(1)).alias("n_receipts"),
                                                  F.min("ts").alias("first_receipt_ts"))
    with_end = per_key.withColumn("window_end", F.to_timestamp(F.substring_index(window_text, "-", -1), layout.STAMP))
    return with_end.select("windowed_key", "window_end", "n_receipts", "first_receipt_ts",
                           (F.unix_millis("first_receipt_ts") - F.unix_millis("window_end")).alias("delay_ms"))


def route_changes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Routing entries added, removed or changed by each settings version."""
    versions = tables.read_config_versions(spark, data_dir)
    order = Window.orderBy("version")  # settings history: a handful of rows
    chain = versions.select("version", "applied_at", F.lag("version").over(order).alias("prev_version"))
    routes = routing.version_routes(versions)
    new = chain.join(routes, "version", "left").select("version", "applied_at", "prev_version", "client",
                                                        F.col("bucket").alias("new_bucket"))
    old = chain.filter(F.col("prev_version").isNotNull()).join(
        routes.withColumnRenamed("version", "prev_version"), "prev_version").select(
        "version", "applied_at", "client", F.col("bucket").alias("old_bucket"))
    both = new.filter(F.col("client").isNotNull()).drop("prev_version").join(
        old, ["version", "applied_at", "client"], "full_outer")
    return (both.filter(~F.col("old_bucket").eqNullSafe(F.col("new_bucket")))
            .select("version", "client", "applied_at", "old_bucket", "new_bucket"))


def early_emissions(receipts: DataFrame, config_versions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per object-name prefix, the lengths of emissions that a fuller one of the same window followed."""
    lengths = (receipts.select("windowed_key", F.trim("value").try_cast("long").alias("length"))
               .filter(F.col("length").isNotNull()).groupBy("windowed_key")
               .agg(F.array_sort(F.collect_set("length")).alias("_lengths")).filter(F.size("_lengths") > 1))
    windows = receipt_windows(receipts, config_versions, settings).select("windowed_key", "expected_prefix")
    n_pairs = F.size("_lengths") - 1
    return (lengths.join(windows, "windowed_key").groupBy("expected_prefix")
            .agg(F.flatten(F.collect_list(F.slice("_lengths", F.lit(1), n_pairs))).alias("early"),
                 F.flatten(F.collect_list(F.slice("_lengths", F.lit(2), n_pairs))).alias("later")))


def compacted_objects(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every stored object, its body without the copies that early emissions left."""
    objects = tables.read_archive_objects(spark, data_dir).dropDuplicates(["bucket", "object_name"]).withColumn(
        "expected_prefix", object_prefix(F.col("object_name")))
    early = early_emissions(tables.read_receipts(spark, data_dir), tables.read_config_versions(spark, data_dir),
                            settings)
    return objects.join(early, "expected_prefix", "left").select(
        "bucket", "object_name", "size_bytes", F.col("body").alias("old_body"),
        without_early_emissions("body", "early", "later").alias("body"))


def archive_compaction(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored objects rewritten without the copies of batches that were emitted again in full.

    A receipt per emission tells the length of each; only a batch that its
    window's next emission repeats is removed. Events that were delivered
    twice stay, and so does every object, also one without a body. The new
    bodies are written beside the archive.
    """
    objects = compacted_objects(spark, data_dir, settings)

    def newlines(text: str) -> Column:
        return F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit("")))

    return storage.store(objects.select(
        "bucket", "object_name", F.col("size_bytes").alias("old_size_bytes"),
        newlines("body").cast("long").alias("n_lines"),
        (newlines("old_body") - newlines("body")).cast("long").alias("removed_lines"), "body",
        layout.utf8_bytes(F.col("body")).alias("size_bytes")), "archive_compaction", data_dir, settings.work_root)


# Reference SQL (DuckDB, tables registered as views under their names) for the
# audits whose result plain SQL can state; tests compare each job with it.

CLIENT_FROM_OBJECT_NAME_SQL = r"""
WITH parts AS (
  SELECT bucket, object_name,
         CASE WHEN len(string_split(object_name, '/')) >= 3
              THEN array_to_string(string_split(object_name, '/')[3:], '/') END AS after_folders
  FROM archive_objects
), rest AS (
  SELECT bucket, object_name,
         CASE WHEN len(string_split(after_folders, '.')) >= 3
              THEN array_to_string(string_split(after_folders, '.')[3:], '.') END AS after_prefix
  FROM parts
)
SELECT bucket, object_name,
       CASE WHEN regexp_full_match(after_prefix, '_+') THEN NULL
            ELSE split_part(after_prefix, '_', 1) END AS client
FROM rest
"""

OBJECT_SIZE_CHECK_SQL = """
SELECT bucket, object_name, size_bytes, strlen(body) AS body_bytes, size_bytes - strlen(body) AS diff_bytes
FROM archive_objects
WHERE body IS NOT NULL AND size_bytes <> strlen(body)
"""

NONCONFORMING_OBJECTS_SQL = r"""
WITH p AS (
  SELECT bucket, object_name, size_bytes, body,
         regexp_extract(object_name, '^([^/]+)/([0-9]{8})/rawlog\.([0-9]{8})_([0-9]{6})\.([^/]+)\.([^./]+)$',
                        ['folder', 'day', 'slot_day', 'clock', 'key', 'tag']) AS m
  FROM archive_objects
)
SELECT bucket, object_name, size_bytes, body IS NOT NULL AS has_body
FROM p
WHERE NOT coalesce(
  m.folder <> '' AND m.day = m.slot_day
  AND try_strptime(m.day || m.clock, '%Y%m%d%H%M%S') IS NOT NULL
  AND strftime(try_strptime(m.day || m.clock, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = m.day || m.clock
  AND length(m.key) - length(replace(m.key, '_', '')) >= 2, false)
"""

CLIENT_STORAGE_USAGE_SQL = r"""
WITH named AS (
  SELECT o.*, c.client FROM archive_objects o
  JOIN (""" + CLIENT_FROM_OBJECT_NAME_SQL + r""") c USING (bucket, object_name)
)
SELECT bucket, client, count(*) AS n_objects, sum(size_bytes) AS size_bytes,
       count(*) FILTER (WHERE body IS NULL) AS n_unfetched,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM named GROUP BY bucket, client
"""

CLIENT_ATTRIBUTION_AUDIT_SQL = r"""
WITH c AS (""" + CLIENT_FROM_OBJECT_NAME_SQL + r"""),
routed AS (
  SELECT c.bucket, c.object_name, c.client,
         coalesce(r.bucket, (SELECT bucket FROM bucket_routes WHERE client = 'default')) AS expected_bucket,
         r.client IS NOT NULL AS matched
  FROM c LEFT JOIN bucket_routes r ON r.client = c.client
)
SELECT * FROM routed WHERE bucket IS DISTINCT FROM expected_bucket
"""

RECEIPT_FINAL_LENGTHS_SQL = """
SELECT windowed_key, count(*) AS n_receipts, count(DISTINCT CAST(trim(value) AS BIGINT)) AS n_values,
       arg_max(CAST(trim(value) AS BIGINT), (ts, seq)) AS final_length, max(CAST(trim(value) AS BIGINT)) AS max_length,
       count(DISTINCT CAST(trim(value) AS BIGINT)) > 1 AS re_emitted
FROM receipts GROUP BY windowed_key
"""

RECEIPT_EMISSION_DELAY_SQL = """
WITH k AS (
  SELECT windowed_key, count(*) AS n_receipts, min(ts) AS first_receipt_ts,
         strptime(split_part(string_split(windowed_key, '@')[-1], '-', 2), '%Y%m%d_%H%M%S') AS window_end
  FROM receipts GROUP BY windowed_key
)
SELECT windowed_key, window_end, n_receipts, first_receipt_ts,
       epoch_ms(first_receipt_ts::TIMESTAMP) - epoch_ms(window_end) AS delay_ms
FROM k
"""

ROUTE_CHANGES_SQL = """
WITH v AS (
  SELECT version, applied_at, lag(version) OVER (ORDER BY version) AS prev_version FROM config_versions
), r AS (
  SELECT version, unnest(routes, recursive := true) FROM config_versions
), new AS (
  SELECT v.version, v.applied_at, r.client, r.bucket FROM v JOIN r USING (version)
), old AS (
  SELECT v.version, v.applied_at, r.client, r.bucket FROM v JOIN r ON r.version = v.prev_version
)
SELECT coalesce(new.version, old.version) AS version, coalesce(new.client, old.client) AS client,
       coalesce(new.applied_at, old.applied_at) AS applied_at, old.bucket AS old_bucket, new.bucket AS new_bucket
FROM new FULL OUTER JOIN old ON new.version = old.version AND new.client = old.client
WHERE old.bucket IS DISTINCT FROM new.bucket
"""

DOUBLE_ARCHIVED_LINES_SQL = """
WITH b AS (
  SELECT bucket, object_name,
         CASE WHEN ends_with(body, chr(10)) THEN string_split(body, chr(10))[1:-2]
              ELSE string_split(body, chr(10)) END AS lines
  FROM archive_objects WHERE body IS NOT NULL AND body <> ''
), l AS (
  SELECT bucket, object_name, unnest(lines) AS line, unnest(generate_series(1, len(lines))) AS line_no FROM b
)
SELECT bucket, object_name, line, count(*) AS n_copies, min(line_no) AS first_line_no
FROM l WHERE line <> '' GROUP BY bucket, object_name, line HAVING count(*) > 1
"""
