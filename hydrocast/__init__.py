"""hydrocast: CTD cruise-file loading and analytics as Spark DataFrame jobs.

Raw cruise text lines go in; a station dimension, a cast dimension and a
depth-profile measurement fact come out, with quality audits, model queries,
profile analytics, incremental and streaming loads built on top.
"""

__version__ = "0.1.0"
