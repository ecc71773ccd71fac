"""Evaluation of the assistant's answers: datasets, scorers, human feedback and learned judges."""
