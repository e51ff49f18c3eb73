"""Default job parameters."""

# Archive files: field separator and number of flags per feature line.
SEPARATOR = "::"
FEATURE_DIM = 18

# Anchor movies for co-rater pair scores and for ranked lists.
PAIR_ANCHOR_MOVIE_ID = 231
LIST_ANCHOR_MOVIE_ID = 2

# Ranked lists: number of results and decimal places used when comparing scores.
TOP_K = 10
SCORE_DECIMALS = 6

# Alternating least squares (ALS): number of latent factors, iterations and regularisation.
RANK = 20
FACTOR_ITERATIONS = 20
REGULARISATION = 0.01

# K-means: number of clusters and maximum iterations.
N_CLUSTERS = 4
CLUSTER_ITERATIONS = 50

# Minimum number of co-ratings for a pair's score to be considered reliable.
MIN_COMMON = 5

# Prior weight, as a number of ratings, used to shrink low-support estimates towards the prior.
SHRINKAGE = 10

# Minimum and maximum rating.
RATING_SCALE = (0.5, 5.0)

SEED = 42
