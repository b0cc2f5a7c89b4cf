"""terrapix: land-cover mapping from satellite pixel deliveries, on Spark.

The library turns raw multi-band pixel deliveries into cloud-masked median
composites, classifies every pixel with a linear softmax model, packs
composites into fixed-size patches stored as record files, scores those files
and publishes dated, georeferenced land-cover images.  Every step is a Spark
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
