"""A small labelled dataset of synthetic URLs, for callers without their own training data.

Each site is listed with one typical page. Many benign sites share a word or substring with unwanted ones, so that no
single word determines the label. Schemes, subdomains and reserved domains are assigned at random and carry no signal.
Most real sites are benign and have uninformative names; random strings represent them.
"""

from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic sites for gambling, drug spam, advertising and tracking, adult content, fraud and piracy, in that order.
UNWANTED = """
    luckystar-casino/welcome-bonus royalspinslots/free-spins/no-deposit betzone365/live-betting/odds
    pokerkings-club/real-money-poker megajackpot-win/slots/jackpot vegasroulette/live-casino/roulette
    bingobonanza/play-bingo-for-cash topbets24/sportsbook/free-bet cryptocasino/deposit-bonus-code
    blackjack-vip/casino/blackjack lotto-millions/buy-lottery-tickets wagerhub/best-betting-sites
    spielcasino/freispiele-bonus apuestas-casino/tragamonedas-gratis slotmania/online-slots/play
    pokerbonus/rakeback/poker-rooms goldenroulette-casino/vip-bonus spinandwin-slots/progressive-jackpot
    sportsbetting-tips/sure-bets/bonus livepoker-cash/texas-poker/deposit gamble-online/top-casinos/gambling
    instant-lottery/lotto-jackpot/win-cash bingo-slots/bingo-bonus highroller-gambling/blackjack/wager

    cheapviagra/buy-viagra-online pills-express/no-prescription/pills rxmeds4less/order-cialis-cheap
    buysteroids/anabolic-steroids-for-sale slimquick-pills/miracle-diet-pills genericcialis/cheap-generic-viagra
    noscript-pharmacy/buy-xanax-cheap potenzpillen/viagra-kaufen malegrow-pills/enlargement-pills
    discount-rx-pills/order-tramadol-overnight viagra-cialis-shop/generic-pills musclesteroids/buy-anabolic-cheap
    overnight-meds/xanax-no-prescription dietpills-offer/miracle-weight-loss cheapmeds-rx/buy-tramadol

    adserver-net/serve/banner-ads clicktrack-ads/click/redirect popunder-media/popunder/zone
    affiliate-clicks/aff/click/offer pixeltracker-ads/track/pixel.gif bannerexchange/adclick/banner
    cpa-offerwall/affiliate/redirect trafficboost-ads/buy-cheap-traffic adsyndicate/adserve/impression
    buybacklinks/cheap-seo-backlinks buyfollowers/buy-cheap-followers popup-adnetwork/popunder-ads
    adclick-tracker/adserver/click paid-traffic/affiliate-offers banner-adnetwork/ads/popup

    xxxtube/porn-videos/hd hotcamgirls/live-sex-cams freeporn-hd/xxx/amateur vip-escorts/escort-girls
    hentaiworld/hentai/uncensored sexydating/adult-hookup/sexy-singles nudecams/nude-webcam-girls
    adultxxx/hardcore-porn pornogratis/videos-porno sexchat-live/sexcam/girls milfdates/sex-dating/milf
    escortfinder/escorts/erotic-massage livecamgirls-xxx/nude-chat amateurporn/free-sex-videos
    erotic-hookup/sexy-milf hentai-porn/xxx-comics hardcore-sextube/porn-stars

    claim-your-prize/you-won/claim-now freegiftcards/claim-free-gift-card paydaycash-now/instant-payday-loans
    secure-login-verify/verify-your-account double-your-bitcoin/bitcoin-giveaway getrichquick/make-money-fast
    luckywinner-rewards/congratulations-winner/claim account-suspended-alert/confirm-password/verify
    phone-giveaway/win-free-phone easycash-loans/no-credit-check/payday forex-millionaire/guaranteed-profit
    virus-alert-fix/your-pc-is-infected cash-giveaway/claim-your-reward fast-payday-loans/instant-cash
    free-bitcoin-bonus/get-rich-guaranteed verify-account-login/account-suspended giftcard-winner/claim-prize

    warezbay/cracked-software/keygen freekeygen/serial-key-crack torrentmovies-hd/dvdrip-torrent
    watchfree-movies/watch-full-movie-free crackedapps/mod-apk-cracked nulledthemes/nulled-premium/warez
    piratetorrents/magnet/camrip-torrent gamehacks-free/aimbot-hack-generator fullcrack-warez/keygen-serial
    hdrip-torrents/free-movie-torrent serialcracks/cracked-games nulled-scripts/free-warez
""".split()

# Hard negatives: synthetic benign sites whose names or pages resemble those above.
LOOKALIKES = """
    sussex-county-council/bins-and-recycling middlesex-history/parish-records wessex-ramblers/walks
    sexualhealth-clinic/advice/appointments sextant-navigation/tutorials unisex-salon/opening-hours
    literary-prize/shortlist/judges physicsprize-foundation/laureates enterprise-architects/patterns
    peaceprize/lectures/prizewinners chess-federation/tournament-winners breadwinner-bakery/menu
    bugtracker/issues/open tracker.kernel-project/packages satellite-tracker/orbits issue-tracker/milestones
    trackandfield/results soundtrack-review/composers railtrack-heritage/timetable pixelart-school/lessons
    alphabets-of-the-world/scripts betterhealth/diabetes tibetan-studies/grammar elizabethan-theatre/plays
    crossroads-cafe/salads threads-and-beads/patterns software-downloads/release-notes clicker-training/puppies
    adult-education/evening-courses adultliteracy/volunteers youngadult-books/reviews girlsintech/mentors
    specialist-surgeons/referrals socialist-history/archive oilspills-research/reports caterpillars/species
    hospital-pharmacy/repeat-prescriptions asteroids-observatory/catalogue timeslots-booking/calendar
    torrential-weather/flood-warnings nutcracker-ballet/tickets pirates-museum/exhibits hackerspace/workshops
    webcam-harbour/weather scampi-kitchen/recipes spinning-and-weaving/guild bannerman-castle/visit
    freesoftware-foundation/licences freedom-of-information/requests insurance-ombudsman/how-to-claim
    moneyadvice-charity/student-loans cheapside-market/stalls accounting-standards/verification
    popular-science/magnets filmarchive/silent-movies birdwatchers/sightings cashew-growers/harvest
""".split()

# Synthetic sites for news, reference, education, software, government, commerce and hobbies.
ORDINARY = """
    daily-herald/politics/election-results rivertown-gazette/local/school-board eveningtribune/opinion/letters
    stadtzeitung/nachrichten/wirtschaft noticias-del-sur/cultura/libros actualites-locales/societe/sante
    open-encyclopedia/wiki/photosynthesis city-library/catalogue/search maritime-museum/collections
    learners-dictionary/definition/harbour northern-university/admissions mathematics-academy/algebra/exercises
    climate-institute/research/publications developer-docs/api/reference python-forum/questions/answers
    engineering-journal/articles/volume ministry-of-transport/statistics childrens-hospital/visiting
    grandmas-recipes/soups/lentil gardeners-almanac/spring/planting alpine-hiking/routes/maps
    street-photography/gallery folkmusic-society/events family-travel/guides/portugal bicycle-shop/products/cart
    volunteer-firefighters/about/contact football-club/fixtures/news legal-aid/privacy-policy
""".split()

NUM_SYNTHETIC_NAMES = 300

SCHEMES = ("http", "https")
SUBDOMAINS = ("", "", "www.", "m.", "blog.")
DOMAINS = ("example", "test", "example.com", "example.net", "example.org")
GENERIC_PATHS = (
    "",
    "index.html",
    "about",
    "en/2041",
    "de/358/",
    "fr/page/7",
    "es/969.html",
)


def build_labelled_urls(spark: SparkSession) -> DataFrame:
    """Build the dataset, with columns ``site``, ``url`` and ``unwanted`` (0 or 1).

    Either the host or the path may be the only signal in a URL. Each site name and page therefore also appears on its
    own, once as the host and once as the path.
    """
    rng = Random(0)

    def make_name() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))

    def make_url(site: str, page: str) -> str:
        return f"{rng.choice(SCHEMES)}://{rng.choice(SUBDOMAINS)}{site}.{rng.choice(DOMAINS)}/{page}"

    rows = []
    for address in UNWANTED + LOOKALIKES + ORDINARY:
        site, _, page = address.partition("/")
        host_variants = [
            (part.replace("/", "-"), rng.choice(GENERIC_PATHS)) for part in (site, page)
        ]
        variants = [
            (site, page),
            (make_name(), site),
            (make_name(), page),
            *host_variants,
        ]
        rows += [
            f"{site},{make_url(*variant)},{int(address in UNWANTED)}"
            for variant in variants
        ]
    for site in (make_name() for _ in range(NUM_SYNTHETIC_NAMES)):
        rows.append(f"{site},{make_url(site, rng.choice(GENERIC_PATHS))},0")

    lines = spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(" ".join(rows)), " ")).alias("line")
    )
    return lines.select(
        F.from_csv("line", "site string, url string, unwanted int").alias("row")
    ).select("row.*")
