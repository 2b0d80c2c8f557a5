"""Streaming jobs that keep stored tables current, and replays that rebuild them from archives.

Sales corrections can arrive weeks later, so no job uses a watermark and late data is never dropped.
The final table contents do not depend on arrival order, batch boundaries or restarts.
"""
