"""Constants for the standard analysis. Operators take all of them as parameters."""

from fractions import Fraction

# Minimum and maximum rating; valid ratings are in half-star increments.
RATING_SCALE = (0.5, 5.0)
RATING_STEPS = tuple(half_stars / 2 for half_stars in range(1, 11))

# A model meets the target when its root mean squared error is below this threshold.
TARGET_RMSE = 0.86490

# Fractions of rows held out for validation and tuning, and the seed for both splits.
VALIDATION_SHARE = Fraction(1, 10)
TEST_SHARE = Fraction(1, 5)
SEED = 1

# Shrinkage values for the grid search: 0, 0.25, ..., 10.
SHRINKAGE_GRID = tuple(step * 0.25 for step in range(41))

# Default shrinkage for models whose last factor is item, user, genre or release year, respectively.
ITEM_SHRINKAGE = 1.75
USER_SHRINKAGE = 4.25
GENRE_SHRINKAGE = 4.25
FINAL_SHRINKAGE = 3.75

# Rating count thresholds: heavy users are above the first, light users below the second.
HEAVY_USER_RATINGS = 1000
LIGHT_USER_RATINGS = 15

# Y-axis ranges for the charts of mean rating by genre and by release year.
GENRE_CHART_RANGE = (3.5, 4.1)
YEAR_CHART_RANGE = (3.2, 4.2)
