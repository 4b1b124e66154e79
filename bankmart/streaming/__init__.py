"""Structured Streaming jobs over arriving raw transaction records.

Sources are folders of raw transaction files (Parquet) that a delivery
process drops in; accounts and customers are static tables read whole.
Progress lives in each query's checkpoint folder, so a stopped job restarted
with the same folders resumes where it left off.
"""

__all__ = [
    
    
]
