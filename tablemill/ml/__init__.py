"""Model training, tuning, evaluation, tracking and scoring. A model is any object with ``transform(DataFrame)``."""
