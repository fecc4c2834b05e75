"""Models for imputing missing values and clustering."""
