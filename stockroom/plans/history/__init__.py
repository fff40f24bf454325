"""Stock history, built from the superseded reports that a load would discard.

These plans use event time only, so late-arriving rows correct the history and duplicates have no effect.
"""
