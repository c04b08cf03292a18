"""Generic DataFrame operators, independent of rate and indicator logic."""
