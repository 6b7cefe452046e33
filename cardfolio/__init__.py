"""Card-portfolio warehouse jobs and cashback analytics on PySpark."""

__version__ = "0.1.0"
