"""Business settings shared across jobs."""

SEED = 42

# Models are trained on loans issued up to this year and evaluated on later ones.
LAST_TRAIN_YEAR = 2015

# The scoring service whose probabilities feed the risk views.
CHAMPION_MODEL = "champion"

# A loan is unaffordable when its payment exceeds this share of monthly income.
AFFORDABILITY_LIMIT = 0.40
