"""Prediction and segmentation models. Predictive models are trained on earlier rows and score later ones."""
