"""barsmith: Spark-native analytics for one-minute futures price bars.

The package turns vendor-delivered bar files into typed tables, stitches the
day's most traded contract into a continuous series, and derives technical
indicators, daily market summaries, rule-based trading signals and data-quality
reports.  Every transformation is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function built from Spark's own operators, so Catalyst
plans the whole chain as one query.
"""

__version__ = "0.1.0"
