"""Table operators that know no retail column names."""
