"""Generic DataFrame operators with no insurance-specific logic.

Each returns complete, exact results even under heavy key skew.
"""
