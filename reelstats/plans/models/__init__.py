"""Models for recommending when and what to publish.

All work that scales with the number of videos runs in Spark. Only fixed-size summaries, such as a
covariance matrix, are collected to the driver for solving.
"""
