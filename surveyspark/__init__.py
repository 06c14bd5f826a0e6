"""surveyspark: coded health-survey intake, cleaning, storage, reporting and
learning as Spark DataFrame jobs."""

__version__ = "0.1.0"
