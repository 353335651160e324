"""feedmatch: correlate a news-event feed with an encyclopedia-edit feed on Spark.

Layers: raw feeds are typed into bronze tables (``sources``), projected,
texted and embedded into silver (``operators.silver``), and paired by hour
and cosine similarity into gold (``operators.correlate``), in batch or as
chained watermarked streams (``streaming``). ``plans`` holds the runnable
jobs, each a function of a session and an input folder.
"""

__version__ = "0.1.0"
