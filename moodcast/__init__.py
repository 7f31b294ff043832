"""moodcast: relate social-post sentiment to asset prices with Spark.

The package reads and cleans posts and market data, scores posts with word
lists or a naive Bayes text scorer, joins daily sentiment to daily price
changes, fits a one-feature price regression and forecasts price changes in
batch or from a live feed.  Every operator is a DataFrame -> DataFrame
function, so the same code serves batch jobs and Structured Streaming.

Sub-packages:

* ``sources``   -- readers for tables, text lines, CSV and JSON feeds
* ``sinks``     -- tuple-line text, CSV, capture CSV, model and log writers
* ``functions`` -- column expressions: time parsing, text cleaning, hashing
* ``operators`` -- relational building blocks (deltas, joins, models, ...)
* ``plans``     -- complete jobs over a folder of input tables
* ``streaming`` -- live jobs over a landing folder of feed events
"""

__version__ = "0.1.0"
