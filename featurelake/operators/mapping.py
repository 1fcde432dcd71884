"""Column renames and feature-reference resolution."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.model import DefinitionError, FeatureView, Registry


def apply_field_mapping(df: DataFrame, mapping: dict[str, str], declared: Iterable[str] = ()) -> DataFrame:
    """Rename ``{source: target}`` columns in one projection, so swapped names work.

    A declared view column that was mapped away (a source name that is not also a target)
    is an error.
    """
    if not mapping:
        return df
    missing = [s for s in mapping if s not in df.columns]
    if missing:
        raise DefinitionError(f"field mapping names absent column(s) {missing}")
    gone = set(mapping) - set(mapping.values())
    bad = [c for c in declared if c in gone]
    if bad:
        raise DefinitionError(f"column(s) {bad} were renamed by the field mapping and cannot be declared")
    targets = [mapping.get(c, c) for c in df.columns]
    if len(set(targets)) != len(targets):
        raise DefinitionError(f"field mapping yields duplicate column names: {targets}")
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


@dataclass(frozen=True)
class ResolvedRef:
    view: FeatureView
    feature: str
    output_name: str


def parse_reference(ref: str) -> tuple[str, str]:
    if ref.count(":") != 1:
        raise DefinitionError(f"feature reference {ref!r} is not of the form view:feature")
    view, feat = ref.split(":")
    return view, feat


def resolve_references(registry: Registry, refs: Sequence[str], full_feature_names: bool = False) -> list[ResolvedRef]:
    """Resolve ``view:feature`` references; unknown views or features and name clashes fail.

    Output names are ``feature`` or, with ``full_feature_names``, ``view__feature``.
    """
    out: list[ResolvedRef] = []
    for ref in refs:
        view_name, feat = parse_reference(ref)
        view = registry.view(view_name)
        view.feature(feat)
        out.append(ResolvedRef(view, feat, f"{view_name}__{feat}" if full_feature_names else feat))
    names = [r.output_name for r in out]
    dup = sorted({n for n in names if names.count(n) > 1})
    if dup:
        raise DefinitionError(
            f"feature name collision for {dup}; request full feature names (view__feature) to tell them apart"
        )
    return out


def group_by_view(resolved: Sequence[ResolvedRef]) -> list[tuple[FeatureView, list[ResolvedRef]]]:
    """References grouped by view, in first-request order."""
    groups: dict[str, tuple[FeatureView, list[ResolvedRef]]] = {}
    for r in resolved:
        groups.setdefault(r.view.name, (r.view, []))[1].append(r)
    return list(groups.values())
