"""Generic DataFrame operators that know no retail column names."""
