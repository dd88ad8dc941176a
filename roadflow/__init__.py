"""roadflow: road-traffic analytics on Apache Spark.

Live feeds of incidents, speed bands, camera frames and roadside sign messages,
together with yearly vehicle and road statistics, become typed tables and
answers: congestion profiles, jam and speed summaries, incident timelines and
hotspots, the latest state of each road or camera, space-time joins between
signs and incidents, and vehicle population trends.

Every operator is a plain function from DataFrames (and parameters) to a
DataFrame, built from native Spark expressions so that Catalyst can push
filters into scans, prune columns and plan partial aggregation.
"""

DEFAULT_TZ = "Asia/Singapore"
