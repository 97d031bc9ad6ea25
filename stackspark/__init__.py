"""stackspark: analytics for ordered stacks of grey images on Spark DataFrames.

A *stack* is an ordered series of equal-size grey images (serial sections of one
specimen).  The library lands raw image rows, builds catalogs, transforms pixels,
scores image pairs inside an index band by masked normalised cross-correlation,
finds nearest slices on a line and resamples stacks by Gaussian-weighted merging.
Every heavy step runs as a Spark job; nothing large is collected on the driver.
"""

__version__ = "0.1.0"
