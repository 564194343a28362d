"""Recommenders: ``Popular(days=7).fit(data).recommend(users, 10)``."""

from reelrank.models.base import Model, Recommender
from reelrank.models.documents import DocumentEmbedding
from reelrank.models.factors import Factors
from reelrank.models.neighbours import ItemNeighbours
from reelrank.models.paragraphs import ParagraphVectors
from reelrank.models.popular import Popular, SegmentPopular
from reelrank.operators.target_statistics import TargetEncoding

__all__ = [
    "DocumentEmbedding",
    "Factors",
    "ItemNeighbours",
    "Model",
    "ParagraphVectors",
    "Popular",
    "Recommender",
    "SegmentPopular",
    "TargetEncoding",
]
