"""Inference with the saved model: portfolio scoring, what-if scenarios and score explanations.

These jobs use the active model under ``target`` and the mart published there for the given
``source`` and ``as_of`` date. A missing model or mart is first built from ``source``; a mart from a
different source raises an error. The ``score_*`` functions never train: if the model cannot be
loaded, they raise an error that includes its path.
"""
