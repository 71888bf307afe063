"""Catalogues of recording rules, alert rules and dashboard panels. Each catalogue is evaluated in a single run."""
