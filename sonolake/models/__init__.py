"""Distributed training and inference for sound classifiers."""

from sonolake.models.classifier import Classifier
from sonolake.models.linear import LinearClassifier
from sonolake.settings import Settings

LINEAR_CLASSIFIER = LinearClassifier()
