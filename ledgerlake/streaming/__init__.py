"""Structured Streaming jobs: change streams and real-time fraud scoring.

Every row rule is a plain Column expression shared with the batch form of
the same job, so a stream's output over a whole feed equals the batch job.
"""
