"""Learners, model validation and ensembling.

Most jobs need one model per fold, seed or target. Training rows therefore carry a ``fit`` id, a
learner trains one model per id, and each row is scored by the model with the matching id.
Out-of-fold prediction then reduces to assigning fit ids to rows.
"""
