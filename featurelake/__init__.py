"""featurelake: point-in-time feature retrieval, materialization, lookup, ingestion and
feature quality, written as Spark DataFrame and Structured Streaming jobs."""

from featurelake.model import Feature, FeatureService, FeatureView, Registry, Source
from featurelake.operators.pit import point_in_time_join

__all__ = ["Feature", "FeatureService", "FeatureView", "Registry", "Source", "point_in_time_join"]
