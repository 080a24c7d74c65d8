"""Generic DataFrame operators that are independent of the sales domain and robust to data skew."""
