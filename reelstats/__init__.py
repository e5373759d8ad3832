"""Channel and video analytics on Spark: from landed API pages to a warehouse and its reports."""

__version__ = "0.1.0"
