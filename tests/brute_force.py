"""Naive single-machine reference implementations of computations that can't be expressed in SQL."""

import math

import numpy as np
import pandas as pd


def gaussian_density(values, points):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((np.asarray(points)[:, None] - values) / bandwidth) ** 2) / 2)
    return kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def roc_area(labels, scores):
    """Compute ROC AUC, the fraction of correctly ordered positive-negative pairs, using the rank-sum formula."""
    positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def standardize(x, like=None):
    like = x if like is None else like
    return (x - like.mean(axis=0)) / np.where(
        np.ptp(like, axis=0) > 0, like.std(axis=0, ddof=1), np.inf
    )


def probability(z, weights, intercept):
    return 1 / (1 + np.exp(-(z @ weights + intercept)))


def objective(z, labels, weights, intercept, reg_param, elastic_net):
    weights = np.asarray(weights)
    log_odds = z @ weights + intercept
    penalty = (
        elastic_net * np.abs(weights).sum() + (1 - elastic_net) * (weights**2).sum() / 2
    )
    return (np.logaddexp(0, log_odds) - labels * log_odds).mean() + reg_param * penalty


def minimize(z, labels, reg_param, elastic_net, max_iter=5000):
    """Find the weights and intercept that minimize :func:`objective` using proximal gradient descent."""
    lr = 1 / (max(1, np.linalg.norm(z, 2) ** 2 / len(z)) / 4 + reg_param)
    weights, intercept = np.zeros(z.shape[1]), 0.0
    for _ in range(max_iter):
        errors = probability(z, weights, intercept) - labels
        updated = weights - lr * (
            errors @ z / len(z) + reg_param * (1 - elastic_net) * weights
        )
        previous = weights
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - lr * reg_param * elastic_net, 0
        )
        intercept -= lr * errors.mean()
        if max(np.abs(weights - previous).max(), abs(errors.mean())) < 1e-11:
            break
    return weights, intercept


def min_objective(z, labels, reg_param, elastic_net):
    return objective(
        z, labels, *minimize(z, labels, reg_param, elastic_net), reg_param, elastic_net
    )


def held_out_scores(x, labels, held_out, reg_param, elastic_net):
    """Predict probabilities for the ``held_out`` rows, fitting the scaling and the model on the remaining rows."""
    model = minimize(
        standardize(x[~held_out]), labels[~held_out], reg_param, elastic_net
    )
    return probability(standardize(x[held_out], like=x[~held_out]), *model)


def encode(train_df, df):
    """Encode ``df`` as 17 features using the IQR bounds and label frequencies of ``train_df`` (NaN if unseen)."""
    measures = ["age_years", "height", "weight", "ap_hi", "ap_lo"]
    q1 = train_df[measures].quantile(0.25)
    q3 = train_df[measures].quantile(0.75)

    def derive_features(table):
        t = table.assign(
            **table[measures]
            .astype(float)
            .clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), axis=1)
        )
        t["bmi"], t["pulse_pressure"] = (
            t.weight / (t.height / 100) ** 2,
            t.ap_hi - t.ap_lo,
        )
        bands = [
            (t.ap_hi < 120) & (t.ap_lo < 80),
            (t.ap_hi < 130) & (t.ap_lo < 80),
            (t.ap_hi < 140) | (t.ap_lo < 90),
        ]
        t["pressure"] = np.select(bands, ["normal", "elevated", "stage_1"], "stage_2")
        t["ages"] = np.array(["young", "middle_aged", "senior", "elderly"])[
            np.digitize(t.age_years, [40, 55, 65])
        ]
        t["build"] = np.array(["underweight", "normal", "overweight", "obese"])[
            np.digitize(t.bmi, [18.5, 25, 30])
        ]
        points = np.digitize(t.age_years, [40, 55, 65]) + np.digitize(t.bmi, [25, 30])
        points += np.maximum(
            np.digitize(t.ap_hi, [130, 140]), np.digitize(t.ap_lo, [80, 90])
        )
        lab_points = sum(
            t[name].map({2: 1, 3: 2}).fillna(0) for name in ("cholesterol", "gluc")
        )
        t["risk_score"] = (points + lab_points + t.smoke + t.alco + 1 - t.active).clip(
            upper=10
        )
        return t

    train_features = derive_features(train_df)
    encoded = derive_features(df)
    for name in ("pressure", "ages", "build"):
        order = (
            train_features[name]
            .value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index
        )
        encoded[name] = encoded[name].map(
            {label: index for index, label in enumerate(order)}
        )
    input_cols = [
        "age_years",
        "gender",
        *measures[1:],
        "cholesterol",
        "gluc",
        "smoke",
        "alco",
        "active",
    ]
    return encoded[
        [
            *input_cols,
            "bmi",
            "pulse_pressure",
            "pressure",
            "ages",
            "build",
            "risk_score",
        ]
    ].to_numpy(float)
