"""Default settings for splitting, training and tuning. Operators accept them as arguments."""

# Valid labels in final_status: failed and successful.
OUTCOMES = (0, 1)

# Data splits: random seed, training fraction per label, and the fraction of the training set used
# for fitting during tuning.
SEED = 1492
TRAIN_FRACTIONS = {0: 0.9, 1: 0.9}
FIT_FRACTION = 0.7

# Baseline classifier. A campaign is predicted to succeed if its probability exceeds THRESHOLD.
VOCAB_SIZE = 20000
THRESHOLD = 0.3
MAX_ITERATIONS = 20
TOLERANCE = 1e-6

# Hyperparameter grid, and the L1 penalty used by jobs that skip the grid search.
GRID_REG_PARAMS = (0.001, 0.01, 0.1, 1.0)
GRID_VOCAB_SIZES = (5000, 10000, 20000)
TUNED_REG_PARAM = 0.001
