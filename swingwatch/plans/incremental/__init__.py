"""Tables maintained incrementally by merging one batch at a time.

Each merge commits a progress marker atomically with its rows. A job can therefore be stopped and
restarted at any point, and later runs process only new input.
"""
