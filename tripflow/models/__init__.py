"""Trip-duration model: features, training, tuning, evaluation, persistence and scoring (Spark MLlib)."""
