"""Approximate distinct counts, quantiles and proportions using bounded-size sketches."""
