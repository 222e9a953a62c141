"""The attendance model: resampling, fitting, inference and prediction.

Session attendance is modelled as Poisson with mean ``rate[cell] * effect[month]``, where a cell is a
combination of room, part of day and part of week. Class and instructor are deliberately excluded so that
their effects remain in the residual, which the reports use for ratings.
"""
