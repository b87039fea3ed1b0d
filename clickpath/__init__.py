"""Conversion analytics and prediction for website clickstreams on Spark.

The functions below are the usual way in; the packages hold everything else.
"""

from clickpath.modeling.boosting import load_model, save_model, train
from clickpath.operators.features import build_features, hit_features, session_features
from clickpath.plans.model import predict_sessions

__all__ = ["build_features", "hit_features", "load_model", "predict_sessions", "save_model", "session_features", "train"]
