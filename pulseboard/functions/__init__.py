"""Column-level helpers shared by the operators."""

from pulseboard.functions.numeric import pct, round_half_even, safe_div

__all__ = [
    "pct", "round_half_even", "safe_div",
    
    
    
]
