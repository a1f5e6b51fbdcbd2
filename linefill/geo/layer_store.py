"""Storage and publication of map layers. A layer's latest retrieval supersedes its earlier ones."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.functions.labels import with_line_names
from linefill.geo.shapes import validate_features
from linefill.operators.keys import latest_per_key, union_by_name
from linefill.operators.skew import broadcast_or_salted_join
from linefill.session import run_concurrently
from linefill.sources.geojson import (
    FEATURE_KEY,
    layer_features,
    first_block_per_layer,
    open_layers,
)
from linefill.storage.geoparquet import GeoParquetTable, to_wkb
from linefill.storage.outputs import Outputs
from linefill.storage.partitioned import PartitionedExport, bucket_in_feed_block
from linefill.storage.scratch import materialize
from linefill.vocabulary import check_run_type

# Number of layer buckets per block of feeds. A changed layer rewrites only its own bucket.
LAYER_BUCKETS = 16

_PARTITION_COLUMNS = ("layer_bucket",)
_BUCKET_EXPR = f"{bucket_in_feed_block('layer_id', LAYER_BUCKETS)} AS layer_bucket"
_RETRIEVAL_KEY = ["layer_id", "run_id"]
_RUN_COLUMNS = ("run_id", "run_type", "date_retrieved_utc")
_LINEAGE_COLUMNS = (
    *FEATURE_KEY,
    "feed_id",
    "pipeline_id",
    "provider AS source_name",
    *_RUN_COLUMNS,
)


class LayerStore:
    """Stores raw GeoJSON, the retrieval ledger, and the current corridors, facilities and quarantined features."""

    def __init__(self, outputs: Outputs):
        map_outputs = outputs.below("maps")
        self.texts = map_outputs.table("texts")
        self.ledger = map_outputs.table("retrieval_ledger")
        self.problems = map_outputs.table("problem_layers", "json")
        self.text_ranges = map_outputs.table("text_ranges")
        self.corridors = _spatial_export(map_outputs, "corridors", "MultiPolygon")
        self.facilities = _spatial_export(map_outputs, "facilities", "Point")
        self.quarantine = map_outputs.partitioned_export(
            "quarantine", "parquet", _PARTITION_COLUMNS, "layer_id", FEATURE_KEY
        )
        self.manifest = map_outputs.manifest("manifest", "layer_id")

    def record(
        self,
        layers_df: DataFrame,
        ranges_df: DataFrame | None,
        run_id: str,
        run_type: str,
        retrieved_at: datetime,
    ) -> None:
        """Save the raw GeoJSON and a ledger entry for each layer retrieved in a run, and record missing layers.

        ``ranges_df`` holds the documents that are too large for a single column value.
        """
        check_run_type(run_type)
        run_columns = {
            "run_id": F.lit(run_id),
            "run_type": F.lit(run_type),
            "date_retrieved_utc": F.lit(retrieved_at),
        }
        retrieved_df = layers_df.withColumns(run_columns).filter("geojson IS NOT NULL")
        missing_df = (
            layers_df.withColumns(run_columns)
            .filter("geojson IS NULL")
            .selectExpr(*_RETRIEVAL_KEY, "'file_missing' AS problem")
        )

        def save_retrievals() -> None:
            if ranges_df is not None:
                matched_ranges_df = broadcast_or_salted_join(
                    ranges_df, retrieved_df, ["content_id"], "left_semi"
                )
                self.text_ranges.append_new(
                    matched_ranges_df, ["content_id", "range_no"]
                )
            self.texts.append_new(
                retrieved_df.select(*_RETRIEVAL_KEY, "geojson"), _RETRIEVAL_KEY
            )
            self.ledger.append_new(retrieved_df.drop("geojson"), _RETRIEVAL_KEY)

        run_concurrently(
            layers_df.sparkSession,
            save_retrievals,
            lambda: self.problems.append_new(missing_df, [*_RETRIEVAL_KEY, "problem"]),
        )

    def latest_retrievals(self) -> DataFrame:
        """Return the latest ledger entry for each layer."""
        return latest_per_key(
            self.ledger.read(), ["layer_id"], ["date_retrieved_utc", "run_id"]
        )

    def publish(self, feed_contracts_df: DataFrame) -> None:
        """Replace the features of layers whose latest retrieval or pipeline id differs from the published one."""
        pipelines_df = with_line_names(feed_contracts_df).selectExpr(
            "feed_id", "line_id AS pipeline_id"
        )
        pending_df = self.latest_retrievals().join(pipelines_df, "feed_id", "left")
        if self.manifest.exists():
            pending_df = pending_df.join(
                self.manifest.entries(), [*_RETRIEVAL_KEY, "pipeline_id"], "left_anti"
            )
        pending_df = materialize(pending_df)
        if self.manifest.exists() and pending_df.isEmpty():
            return
        ranges_df = self.text_ranges.read() if self.text_ranges.loads() else None
        blocks_df = materialize(
            open_layers(self.texts.read().join(pending_df, _RETRIEVAL_KEY), ranges_df)
        )
        layers_df = first_block_per_layer(blocks_df)
        unreadable_df = layers_df.filter("features IS NULL").selectExpr(
            *_RETRIEVAL_KEY, "'file_unreadable' AS problem"
        )
        validated_df, _ = run_concurrently(
            pending_df.sparkSession,
            lambda: validate_features(layer_features(blocks_df)),
            lambda: self.problems.append_new(
                unreadable_df, [*_RETRIEVAL_KEY, "problem"]
            ),
        )
        common_columns = (*_LINEAGE_COLUMNS, _BUCKET_EXPR)
        invalid_df = validated_df.filter("problem IS NOT NULL")
        dfs_by_table = {
            self.quarantine: invalid_df.selectExpr(
                *common_columns, "problem", "properties", "source_crs", "geometry"
            )
        }
        for role, table in (
            ("corridor", self.corridors),
            ("facility", self.facilities),
        ):
            valid_df = validated_df.filter(
                f"problem IS NULL AND geometry_role = '{role}'"
            )
            encoded_df = valid_df.withColumn(
                "geometry", to_wkb("polygons", F.lit(role == "facility"))
            )
            dfs_by_table[table] = encoded_df.selectExpr(
                *common_columns, "properties", "position_count", "geometry"
            )
        # A layer previously retrieved for another feed still has its old features in that feed's block.
        retrievals_df = self.ledger.read().join(pending_df, "layer_id", "left_semi")
        partitions_df = materialize(
            retrievals_df.selectExpr("layer_id", _BUCKET_EXPR).distinct()
        )
        run_concurrently(
            pending_df.sparkSession,
            *(
                partial(table.replace, df, partitions_df)
                for table, df in dfs_by_table.items()
            ),
        )
        self.manifest.replace(
            layers_df.selectExpr(
                *_RETRIEVAL_KEY, "pipeline_id", "features IS NOT NULL AS readable"
            ),
            {},
        )

    def summary(self) -> DataFrame:
        """Summarize each layer in the ledger: its latest retrieval, whether it was ``readable``, and stored counts."""
        schema = "layer_id bigint, position_count bigint"
        published_dfs = (
            table.read(schema) for table in (self.corridors, self.facilities)
        )
        count_dfs = [
            self.ledger.read().selectExpr("layer_id", "1 AS retrievals"),
            *(
                features_df.selectExpr("*", "1 AS published_features")
                for features_df in published_dfs
            ),
            self.quarantine.read("layer_id bigint").selectExpr(
                "layer_id", "1 AS quarantined_features"
            ),
        ]
        count_columns = (
            "retrievals",
            "published_features",
            "quarantined_features",
            "position_count",
        )
        totals_df = (
            union_by_name(count_dfs)
            .groupBy("layer_id")
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )
        latest_df = self.latest_retrievals().select(
            *_RETRIEVAL_KEY, "run_type", "date_retrieved_utc"
        )
        return latest_df.join(totals_df, "layer_id").join(
            self.manifest.entries().select("layer_id", "readable"), "layer_id"
        )


def _spatial_export(
    outputs: Outputs, name: str, geometry_type: str
) -> PartitionedExport:
    versions_table = GeoParquetTable(
        outputs.spark,
        f"{outputs.folder}/superseded/{name}",
        "parquet",
        _PARTITION_COLUMNS,
        geometry_type,
    )
    return PartitionedExport(
        f"{outputs.folder}/{name}", versions_table, "layer_id", FEATURE_KEY
    )
