"""Model configurations shared by the built-in queries."""

from dataclasses import replace

from reelrank.models import (
    BoostedRanker,
    Factors,
    Popular,
    SegmentPopular,
    TargetEncoding,
)
from reelrank.operators.features import UNKNOWN

LIST_LENGTH = 10
CANDIDATE_DEPTH = 100

# External models whose scores in ``candidates`` become ``score_0`` and ``score_1``.
CANDIDATE_MODELS = ("editorial", "session")

# Default categorical features for the rankers.
RANKER_CATEGORIES = ("age", "sex", "release_year_cat", "content_type")

POPULAR = Popular(days=10)
UNSEEN_POPULAR = replace(POPULAR, exclude_seen=True)
UNSEEN_BY_SEGMENT = SegmentPopular(days=10, exclude_seen=True, missing=UNKNOWN)

# Count only watches that cover at least 10% of the title and last at least 2,000 seconds.
SUBSTANTIAL_POPULAR = Popular(days=10, min_pct=10, min_dur=2000)
SUBSTANTIAL_BY_SEGMENT = SegmentPopular(
    days=10, min_pct=10, min_dur=2000, missing=UNKNOWN
)

# Same as above, with the threshold raised to 20% of the title.
STRICT_POPULAR = replace(SUBSTANTIAL_POPULAR, min_pct=20)
STRICT_BY_SEGMENT = replace(SUBSTANTIAL_BY_SEGMENT, min_pct=20)

# The baselines count every row. The segment window spans eight days: the latest date and the seven before it.
WEEKLY_POPULAR = Popular(days=7, min_dur=None)
WEEKLY_BY_GROUP = SegmentPopular(
    days=8,
    min_dur=None,
    segment=("age", "income", "sex"),
    shared_window=True,
    fall_back=False,
    missing=UNKNOWN,
)

# Weighted by watch percentage; titles that were neither abandoned nor finished may be recommended again.
WIDE_FACTORS = Factors(factors=150, weighted=True, exclude="closed")

# Deep trees on one-hot features. Every release year is a candidate split, and missing years are not imputed.
ONE_HOT_RANKER = BoostedRanker(
    numeric=("release_year",),
    categorical=("age", "sex", "content_type"),
    lists=("actors",),
    fill_gaps=False,
    trees=20,
    depth=6,
    learning_rate=0.3,
    penalty=1.0,
    min_hessian=1.0,
    min_gain=1e-6,
    max_bins=None,
)

# Uses the external model scores and one target statistic per categorical (including directors) and text feature.
TARGET_ENCODED_RANKER = BoostedRanker(
    numeric=("score_0", "score_1"),
    targets=TargetEncoding(
        (*RANKER_CATEGORIES, "directors"), ("countries", "genres"), prior=0.05
    ),
)

# Crosses age and sex with genre and content type. Crossed values are sparser, so the prior is weighted more heavily.
CROSSED_TARGETS = TargetEncoding(
    categorical=("age", "sex", "content_type"),
    text=("genres",),
    prior=0.05,
    strength=20.0,
    crosses=(("age", "genres"), ("sex", "genres"), ("age", "sex", "content_type")),
)
