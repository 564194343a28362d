"""Convert recommender configs to and from plain mappings for the CLI and run logging."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import fields, is_dataclass, replace

from reelrank.models.base import Recommender
from reelrank.models.confidence import ConfidenceFactors
from reelrank.models.factors import Factors
from reelrank.models.hybrid import RankBlend, TwoStage, TwoStep
from reelrank.models.neighbours import ItemNeighbours
from reelrank.models.popular import Popular, SegmentPopular
from reelrank.models.ranker import BoostedRanker
from reelrank.models.summed import RankingFactors
from reelrank.operators.ranking_loss import RankingLoss
from reelrank.operators.target_statistics import TargetEncoding

RECOMMENDERS = {
    cls.__name__: cls
    for cls in (
        *(Popular, SegmentPopular, ItemNeighbours),
        *(Factors, RankingFactors, ConfidenceFactors),
        *(RankBlend, TwoStep, TwoStage),
    )
}

# Spec keys whose values are nested config objects.
_NESTED_SPEC_TYPES = {
    "ranker": BoostedRanker,
    "targets": TargetEncoding,
    "loss": RankingLoss,
}


def recommender_from_spec(spec: Mapping) -> Recommender:
    """Build a recommender from a spec such as ``{"type": "Popular", "days": 7}``.

    Each entry of ``models`` is itself a recommender spec. ``ranker``, its ``targets`` and ``loss`` configure a
    ``BoostedRanker``, a ``TargetEncoding`` and a ``RankingLoss``, respectively.
    """
    settings = _parse_settings(spec)
    type_name = settings.pop("type", None)
    if type_name not in RECOMMENDERS:
        raise ValueError(
            f"type must be one of {sorted(RECOMMENDERS)}, not {type_name!r}"
        )
    return RECOMMENDERS[type_name](**settings)


def _parse_settings(spec: Mapping) -> dict:
    def parse_value(name: str, value: object) -> object:
        if name in _NESTED_SPEC_TYPES and value is not None:
            return _NESTED_SPEC_TYPES[name](**_parse_settings(dict(value)))
        if isinstance(value, list):
            return tuple(
                (
                    recommender_from_spec(entry)
                    if name == "models"
                    else parse_value(name, entry)
                )
                for entry in value
            )
        return value

    return {name: parse_value(name, value) for name, value in spec.items()}


def flatten_params(settings: object, prefix: str = "") -> dict[str, object]:
    """Flatten nested settings into a dict with dotted keys, such as ``recommender.models.0.days``."""
    if is_dataclass(settings):
        children = {
            "type": type(settings).__name__,
            **{f.name: getattr(settings, f.name) for f in fields(settings)},
        }
    elif isinstance(settings, tuple) and any(map(is_dataclass, settings)):
        children = dict(enumerate(settings))
    else:
        return {prefix.removesuffix("."): settings}
    return {
        name: value
        for key, child in children.items()
        for name, value in flatten_params(child, f"{prefix}{key}.").items()
    }


def with_param(settings: object, path: str, value: object):
    """Return a copy of ``settings`` with ``value`` set at ``path``, a dotted key from ``flatten_params``."""
    if not path:
        return value
    head, _, rest = path.partition(".")
    if isinstance(settings, tuple) and head.isdigit() and int(head) < len(settings):
        index = int(head)
        return (
            *settings[:index],
            with_param(settings[index], rest, value),
            *settings[index + 1 :],
        )
    if is_dataclass(settings) and head in {field.name for field in fields(settings)}:
        return replace(
            settings, **{head: with_param(getattr(settings, head), rest, value)}
        )
    raise ValueError(f"{type(settings).__name__} has no setting {head!r}")
