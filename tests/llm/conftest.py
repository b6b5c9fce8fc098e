from hypothesis import settings

# Disable deadlines: a test's first example includes import time, and Spark may compete for CPU.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
