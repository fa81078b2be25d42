"""Social-media engagement analytics on Spark.

Raw Instagram and TikTok exports go in; typed staging models, harmonised
content and comment marts, five business reports and two data-quality
suites come out.  Every step is a DataFrame transformation, so the same
code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
