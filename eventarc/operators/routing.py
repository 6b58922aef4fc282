"""Settings versions and bucket routing.

Routing looks up the client parsed from an object name in a small map of
client to bucket, falling back to the map's ``default`` entry. The map and
the settings history are configuration tables of bounded size; they are
read to the driver or broadcast only after their row count is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings


class ConfigTooLarge(ValueError):
    pass


def checked_small(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Mark ``df`` for broadcast after proving it has at most ``max_rows`` rows.

    Beyond that bound the table is joined by a shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Read a configuration table to the driver, refusing an unbounded one."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ConfigTooLarge(f"{what} has more than {max_rows} rows")
    return rows


@dataclass(frozen=True)
class VersionInfo:
    version: int
    applied_at: object
    folder: str
    slot_seconds: int


def versions(config_versions: DataFrame, settings: Settings = DEFAULT) -> list[VersionInfo]:
    rows = collect_small(config_versions.select("version", "applied_at", "sdk_folder", "slot_seconds"),
                         settings.max_broadcast_rows, "config_versions")
    return sorted((VersionInfo(r.version, r.applied_at, r.sdk_folder, r.slot_seconds) for r in rows),
                  key=lambda v: v.version)


def latest_version(config_versions: DataFrame, settings: Settings = DEFAULT) -> VersionInfo:
    """The settings row with the largest version number."""
    row = config_versions.orderBy(F.col("version").desc()).select(
        "version", "applied_at", "sdk_folder", "slot_seconds").first()
    if row is None:
        raise ValueError("config_versions is empty")
    return VersionInfo(row.version, row.applied_at, row.sdk_folder, row.slot_seconds)


def version_at(time_col: Column, infos: list[VersionInfo]) -> Column:
    """Version in force at ``time_col``: largest applied_at at or before it, else the smallest version."""
    by_time = sorted(infos, key=lambda v: (v.applied_at, v.version))
    expr = F.lit(min(v.version for v in infos)).cast("long")
    for info in by_time:  # later entries override earlier ones
        expr = F.when(time_col >= F.lit(info.applied_at), F.lit(info.version).cast("long")).otherwise(expr)
    return expr


def version_field(version_col: Column, infos: list[VersionInfo], field: str) -> Column:
    """Map a version number to one of its scalar settings."""
    expr = F.lit(None)
    for info in infos:
        expr = F.when(version_col == F.lit(info.version), F.lit(getattr(info, field))).otherwise(expr)
    return expr


def lookup_bucket(df: DataFrame, client_col: str, routes: DataFrame, settings: Settings = DEFAULT,
                  bucket_col: str = "bucket", matched_col: str | None = "matched") -> DataFrame:
    """Left-join the routing map on exact client text; fall back to its default entry."""
    routes = routes.select(F.col("client").alias("_route_client"), F.col("bucket").alias("_route_bucket"))
    small = checked_small(routes, settings.max_broadcast_rows, "bucket_routes")
    joined = df.join(small, F.col(client_col) == F.col("_route_client"), "left")
    out = joined.withColumn(bucket_col, F.coalesce(F.col("_route_bucket"), F.lit(default_bucket(routes, settings))))
    if matched_col:
        out = out.withColumn(matched_col, F.col("_route_client").isNotNull())
    return out.drop("_route_client", "_route_bucket")


def default_bucket(routes: DataFrame, settings: Settings = DEFAULT) -> str:
    """Bucket of the map's default entry, else the settings' bucket for unrouted clients."""
    rows = collect_small(routes.filter(F.col("_route_client") == settings.default_client).select("_route_bucket"),
                         1, "default route")
    return rows[0][0] if rows else settings.unrouted_bucket


def version_routes(config_versions: DataFrame) -> DataFrame:
    """(version, client, bucket) for every route of every settings version."""
    return config_versions.select("version", F.explode("routes").alias("r")).select(
        "version", F.col("r.client").alias("client"), F.col("r.bucket").alias("bucket"))


def lookup_versioned_bucket(df: DataFrame, version_col: str, client_col: str, config_versions: DataFrame,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Route with the map of the version in ``version_col``."""
    routes = version_routes(config_versions).select(
        F.col("version").alias("_rv"), F.col("client").alias("_route_client"),
        F.col("bucket").alias("_route_bucket"))
    defaults = (routes.filter(F.col("_route_client") == settings.default_client)
                .select(F.col("_rv").alias("_dv"), F.col("_route_bucket").alias("_default_bucket")))
    joined = (df.join(checked_small(routes, settings.max_broadcast_rows, "routes"),
                      (F.col(version_col) == F.col("_rv")) & (F.col(client_col) == F.col("_route_client")), "left")
              .join(checked_small(defaults, settings.max_broadcast_rows, "default routes"),
                    F.col(version_col) == F.col("_dv"), "left"))
    return (joined.withColumn("bucket", F.coalesce("_route_bucket", "_default_bucket", F.lit(settings.unrouted_bucket)))
            .withColumn("matched", F.col("_route_client").isNotNull())
            .drop("_rv", "_route_client", "_route_bucket", "_dv", "_default_bucket"))
