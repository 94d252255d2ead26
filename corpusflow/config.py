"""Constants shared by every operator: classes, markers, sizes and seeds."""

from __future__ import annotations

# Class index -> class name of the labelled corpus.
CLASS_NAMES: dict[int, str] = {0: "Thyroid Cancer", 1: "Colon Cancer", 2: "Lung Cancer"}
NUM_CLASSES = len(CLASS_NAMES)

# Per-class column suffixes used by the prediction store (confidence_<suffix>).
CLASS_SUFFIXES: tuple[str, ...] = ("thyroid", "colon", "lung")

# The two columns a landed CSV file must name in its header, in this order.
REQUIRED_COLUMNS: tuple[str, ...] = ("medical_abstract", "condition_label")
TEXT_COLUMN = "medical_abstract"
LABEL_COLUMN = "condition_label"

# Field values that a CSV reader treats as missing (compared exactly).
NULL_MARKERS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
)

# Unicode white space removed from the edges of a text: the characters for
# which Python's str.isspace() is true.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Vocabulary: id 0 pads, id 1 is the out-of-vocabulary token, words from 2.
PAD_ID = 0
OOV_ID = 1
OOV_TOKEN = "<OOV>"
NUM_WORDS = 20_000
MAX_LEN = 500

SEED = 42
TEST_SHARE_PCT = 15
VALIDATION_SHARE_PCT = 15

# Probabilities are clipped here before taking the log in a cross-entropy.
PROB_FLOOR = 1e-7

# Largest stop-word list that is inlined into expressions.
MAX_STOP_WORDS = 10_000
