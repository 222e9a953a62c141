"""Turnout: identify classes and instructors with higher or lower attendance than expected.

The library cleans a schedule of class sessions, models expected attendance from each session's room, time and
month, and reports the difference between observed and expected attendance (``mar``) by week.
"""

__version__ = "0.1.0"
