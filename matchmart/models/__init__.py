"""Machine learning models, each trained with Spark on one data split and applied to the rest."""
