"""Weak supervision label model that estimates rule accuracies without ground-truth labels."""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

MAX_BAD_KINDS = 6

_MAX_STEPS = 500
_TOLERANCE = 1e-7
# Prior pseudocounts of (GOOD, BAD) votes, added for each class and rule.
_PRIOR_VOTES_ON_GOOD = (4.5, 0.5)
_PRIOR_VOTES_ON_BAD = (0.5, 0.5)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene (1979) model: rule votes are independent given a text's latent class.

    Class 0 is good text; the other classes are types of bad text. With a single bad class, the fit
    would converge on one type and treat the rules that detect the other types as noise.
    ``approval[c, r]`` is the probability that rule ``r`` votes ``GOOD`` on a text of class ``c``,
    given that it does not abstain.
    """

    shares: np.ndarray
    approval: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        return self.shares @ np.vstack([self.approval[:1], 1 - self.approval[1:]])

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes and each class."""
        good_log_probs = (votes == GOOD) @ np.log(self.approval).T
        return (
            np.log(self.shares)
            + good_log_probs
            + (votes == BAD) @ np.log1p(-self.approval).T
        )

    def log_likelihoods(self, votes: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood of each row of votes."""
        return np.logaddexp.reduce(self.log_joint(votes), axis=1)

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the class posteriors for each row of votes; column 0 is the good class."""
        return np.exp(
            self.log_joint(votes) - self.log_likelihoods(votes)[:, np.newaxis]
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts by expectation-maximisation (EM).

    Bad classes are added greedily, each seeded from the worst-fitting pattern and kept if it
    improves the Bayesian information criterion (BIC). At least two rules must vote ``BAD`` on each
    bad class, since a rule that only ever does so alone is indistinguishable from a noisy one.
    """
    is_candidate = (votes == BAD).sum(axis=1) > 1
    bic_penalty = (votes.shape[1] + 1) / 2 * np.log(counts.sum() + 1)
    model = _run_em(votes, counts, np.ones((len(votes), 1)))
    for _ in range(min(MAX_BAD_KINDS, is_candidate.sum())):
        weighted_log_likelihoods = counts * model.log_likelihoods(votes)
        seed_idx = np.where(is_candidate, weighted_log_likelihoods, np.inf).argmin()
        is_candidate[seed_idx] = False
        matches_seed = (votes[:, votes[seed_idx] == BAD] == BAD).all(
            axis=1, keepdims=True
        )
        posteriors = np.hstack([model.posteriors(votes) * ~matches_seed, matches_seed])
        candidate_model = _run_em(votes, counts, posteriors)
        gain = (
            counts @ candidate_model.log_likelihoods(votes)
            - weighted_log_likelihoods.sum()
        )
        has_multi_rule_support = (
            (candidate_model.approval[1:] < 0.5).sum(axis=1) > 1
        ).all()
        if has_multi_rule_support and (gain > bic_penalty or len(model.shares) == 1):
            model = candidate_model
    return model


def _run_em(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    """Run EM, starting from the given class posteriors for each row of votes."""
    prior = np.array(
        [_PRIOR_VOTES_ON_GOOD] + [_PRIOR_VOTES_ON_BAD] * (posteriors.shape[1] - 1)
    )
    # Pin texts with no BAD votes to the good class to prevent label switching.
    has_no_bad_votes = (votes != BAD).all(axis=1, keepdims=True)
    for _ in range(_MAX_STEPS):
        expected_counts = (
            np.where(has_no_bad_votes, np.eye(1, len(prior)), posteriors).T * counts
        )
        good_counts = expected_counts @ (votes == GOOD) + prior[:, :1]
        bad_counts = expected_counts @ (votes == BAD) + prior[:, 1:]
        class_priors = (expected_counts.sum(axis=1) + 1) / (counts.sum() + len(prior))
        model = LabelModel(class_priors, good_counts / (good_counts + bad_counts))
        posteriors, prev_posteriors = model.posteriors(votes), posteriors
        if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
            break
    return model
