"""Vocabularies, bins and thresholds shared by every operator.

Operators take these as keyword parameters with the values below as defaults,
so a team can audit another dataset by passing its own vocabularies.
"""

from __future__ import annotations

# One-hot ground-truth columns, in tie-breaking order (the first wins a tie).
DIAGNOSIS_COLUMNS = ("MEL", "NV", "BCC", "AK", "BKL", "DF", "VASC", "SCC", "UNK")

# Diagnoses a reviewer may choose and a classifier is trained on (no UNK).
REVIEWABLE_DIAGNOSES = ("MEL", "NV", "BCC", "AK", "BKL", "DF", "VASC", "SCC")

# Left-closed age bin edges and their labels: [0,20) '<20' ... [80,120) '80+'.
AGE_BIN_EDGES = (0, 20, 30, 40, 50, 60, 70, 80, 120)
AGE_GROUP_LABELS = ("<20", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+")

# Age groups in display order, with the bucket for unusable ages last.
AGE_GROUP_ORDER = AGE_GROUP_LABELS + ("missing",)

# Sex vocabulary of the one-hot encoder; other cleaned values encode as all zeros.
SEX_VOCABULARY = ("female", "male", "missing")

# Raw category text that means "not recorded" after trimming and lower-casing.
MISSING_CATEGORY_TOKENS = ("", "nan", "unknown")

MISSING = "missing"
UNLABELED = "missing_or_unlabeled"
GROUP_SEPARATOR = " | "

# The three demographic attributes every balance metric is computed for.
FAIRNESS_ATTRIBUTES = ("sex_clean", "age_group", "age_x_sex")

# Stored review vocabularies.
REVIEW_STATUSES = ("confirm labels", "request second review", "mark uncertain", "exclude from training")
HOLD_OUT_STATUSES = ("exclude from training", "mark uncertain")
REVIEWER_CONFIDENCES = ("high", "medium", "low")
PENDING = "pending"

# Review queue reasons, in rule order.
REASON_MISSING = "missing age or sex metadata"
REASON_UNDERREPRESENTED = "underrepresented age x sex group"
REASON_RARE = "rare diagnosis within age x sex group"

# Re-review reasons after a training run.
REASON_WEAK_GROUP = "post-training weak age x sex group"
REASON_LOW_CONFIDENCE = "post-training low confidence error"

# Default thresholds.
REPRESENTATION_THRESHOLD = 0.8
RARE_COMBO_THRESHOLD = 25
WEAK_GROUP_MIN_N = 12
WEAK_GROUP_ACCURACY_MARGIN = 0.12
WEAK_GROUP_CONFIDENCE = 0.42
LOW_CONFIDENCE_ERROR = 0.38
MAX_TRAIN_ROWS = 5000
MAX_VALIDATION_ROWS = 1500
MIN_ROWS_PER_LABEL = 80
VALIDATION_FRACTION = 0.25
SEED = 42

# Image archive layout and thumbnail size.
IMAGE_ROOT = "file:/archive/lesions"
IMAGE_EXTENSION = ".png"
THUMBNAIL_SIDE = 32

# Tokens a CSV export uses for "no value"; a field exactly equal to one is null.
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Columns of the stored review table, in order.
REVIEW_COLUMNS = (
    "image",
    "review_status",
    "reviewed_diagnosis",
    "reviewed_age",
    "reviewed_sex",
    "reviewer_confidence",
    "reviewer_notes",
    "reviewed_at",
    "review_seq",
)

# Size above which a small aggregate is no longer broadcast but shuffle-joined.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
