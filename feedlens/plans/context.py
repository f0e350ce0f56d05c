"""Shared intermediate tables of one audit over one set of feeds.

A query or job asks the context for the tables it needs; each is built once per context:

* ``master``   - the postal-code by month master, persisted (integers only, so a recomputed
  partition after an executor loss is identical);
* ``scored``   - master rows with volume and scores (a projection of ``master``);
* ``profile``  - the behaviour profile: flagged rows, the checkpointed entity table and
  every cutoff;
* ``means``    - per-postal-code mean scores, checkpointed because floating-point sums
  depend on task order and the segmentation must see one fixed set of means;
* ``segments`` - the named K-Means segmentation of active postal codes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.panel import build_master, score_panel
from feedlens.operators.profiles import BehaviourProfile, behaviour_profile
from feedlens.operators.segments import Segmentation, entity_profile, entity_segments, labelled_periods
from feedlens.session import cut_lineage
from feedlens.sources.feeds import Feeds, read_feeds


class AuditContext:
    """Lazily built, reused tables for one run over the feeds in ``source_dir``, or over a written ``master``."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None, fmt: str = "parquet",
                 feeds: Feeds | None = None, master: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self._feeds = feeds
        self._master = master

    @cached_property
    def feeds(self) -> Feeds:
        if self._feeds is not None:
            return self._feeds
        if self.source_dir is None:
            raise ValueError("no feeds: give source_dir or feeds")
        return read_feeds(self.spark, self.source_dir, self.fmt)

    @cached_property
    def master_lazy(self) -> DataFrame:
        """The master as a plan, for single-pass queries that need no reuse."""
        if self._master is not None:
            return self._master
        return build_master(self.feeds)

    @cached_property
    def master(self) -> DataFrame:
        """The master, written once for reuse across several passes; a given one is used as it is.

        A checkpoint belongs to this context alone. A cached table would also answer later
        reports over the same folder, after new feed rows have landed there.
        """
        return self._master if self._master is not None else cut_lineage(self.master_lazy)

    @cached_property
    def scored(self) -> DataFrame:
        return score_panel(self.master)

    @cached_property
    def scored_lazy(self) -> DataFrame:
        return score_panel(self.master_lazy)

    @cached_property
    def profile(self) -> BehaviourProfile:
        return behaviour_profile(self.scored)

    @cached_property
    def means(self) -> DataFrame:
        return cut_lineage(entity_profile(self.scored))

    @cached_property
    def segments(self) -> Segmentation:
        return entity_segments(self.means)

    @cached_property
    def labelled(self) -> DataFrame:
        return labelled_periods(self.scored, self.segments.assigned)
