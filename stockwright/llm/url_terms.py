"""Vocabulary of the URL filter.

Terms are chosen by what they mean.  A strict term has hardly any use on other
pages.  A soft one has, such as a medicine, a card game or a place called
Casino; its forms are written with ``|`` and count as one term, so that a URL
needs words of two meanings to be blocked.
"""

from __future__ import annotations

from itertools import product


def joined(before: str, after: str) -> set[str]:
    """Both words as one, with and without a hyphen between them."""
    return {a + mark + b for a, b, mark in product(before.split(), after.split(), ("", "-"))}


_ADULT = """
anal-sex ballbusting bangbros bdsm blowjob blowjobs bondagesex brazzers bukkake camgirl camgirls camsex camwhore
camwhores chaturbate cocksucker cocksucking creampie creampies cuckold cuckolds cumshot cumshots cunnilingus
deepthroat dildo dildos doublepenetration ejaculation-video erotik erotikfilm fellatio femdom fetishcams footjob
footjobs fuck fucked fucker fuckers fucking fucks gangbang gangbangs gloryhole gloryholes handjob handjobs
hardcoresex hentai hentaihaven jerkoff livejasmin masturbating masturbation-video milf milfs myfreecams
naughtyamerica nudecams nudevista onlyfans-leak onlyfans-leaks onlyfansleaks orgasm-video orgies orgy phonesex
playboyplus porn porn-hub porn-tube porndude pornhub porno pornofilm pornofilme pornografia pornografico
pornographie pornography pornos pornosu pornstar pornstars porntube pornvideo pornvideos pr0n pussies redtube rimjob
sexcam sexcams sexchat sexdate sexfilm sexfilme sexkontakte sexshop sextape sextapes sextoy sextoys sexvideo
sexvideos shemale shemales slutty spankbang spankwire stripchat strapon swingersclub threesomes titfuck tittyfuck
tnaflix tube8 upskirt upskirts voyeurcam voyeurcams x-rated xhamster xnxx xrated xtube xvideo xvideos xxx xxxvideo
xxxvideos youjizz youporn
"""
_GAMBLING = """
888casino baccarat-online bet365 betfair betonline betsson betting-odds betway bookmakers-bonus bovada casinobonus
casinobonuses casinogame casinogames casinosite casinosites casinoslots casinospiele cazino-online daftar-slot
draftkings-promo fanduel-promo freespins gluecksspiele igaming judi judi-online jackpotcity kasino-online leovegas
no-deposit-bonus nodepositbonus pokerbonus pokerdom pokerstars royalvegas situs-judi situs-slot slot-gacor slotgacor
slotmachine slotmachines sportsbetting sportwetten sweepstakes-casino togel togel-online unibet wettbonus
williamhill
"""
_PHARMACY = """
canadianpharmacy cialis-generic diet-pills dietpills erectile-pills genericcialis genericviagra herbalviagra
no-prescription-needed noprescription onlinepharmacy penis-enlargement penisenlargement pillstore rxonline
viagra-generic weightlosspills without-prescription
"""
_SPAM = """
article-spinner backlinks-for-sale blackhatseo blackhat-seo bulk-email-sender buybacklinks buyfollowers
buy-followers buylikes buy-likes clickbank-review doorway-pages earn-money-fast essaymill free-iphone free-giftcard
get-rich-quick getrichquick linkfarm link-farm linkfarms make-money-fast makemoneyfast paydayloan paydayloans
payday-loan payday-loans scraperbot seospam spambot spambots spamlink spamlinks spammer spammers work-from-home-jobs
"""
_ADVERTISING = """
adclick adclicks adserver adservers adservice adtracker adtracking ad-server ad-tracker ad-tracking ads-tracker
ads-tracking adsense-click clickfraud clicktracker doubleclick popunder popunders pop-under
"""
_PIRACY = """
1337x cracked-software crackserial cracksoftware keygen-download keygens nulled piratebay rarbg serialkeygen
thepiratebay torrentz torrentz2 warez-download warezsite
"""

STRICT_TERMS = tuple(sorted(
    set("".join((_ADULT, _GAMBLING, _PHARMACY, _SPAM, _ADVERTISING, _PIRACY)).split())
    | joined("amateur asian best cam ebony free gay hardcore hd hot latina lesbian live mature mobile online "
             "real sexy top vr",
             "porn porno sexcam sexcams sexvideo sexvideos xxx hentai milf milfs")
    | joined("porn porno xxx hentai", "blog cams clips forum gallery live movie movies pics photos site sites stream "
             "tube tv video videos zone")
    | joined("best bitcoin bonus crypto free internet live lucky mobile new online real royal top vegas vip web",
             "baccarat betting bets bingo blackjack bookie bookies casino casinos gambling jackpot jackpots kasino poker "
             "roulette slot slots sportsbook sportsbooks")
    | joined("buy cheap cheapest discount generic order",
             "adderall ambien cialis clonazepam codeine diazepam hydrocodone kamagra levitra lorazepam modafinil "
             "oxycodone percocet phentermine pills sildenafil soma steroids tadalafil tramadol valium "
             "vardenafil viagra vicodin xanax zolpidem")))

_SOFT = """
adult|adults
nude|nudes|nudity|naked
sex|sexe|sexo|sexual
sexy|sexier|sexiest
erotic|erotica|erotico|erotique
escort|escorts|escorting
dating|hookup|hookups|singles
cams|cam
webcam|webcams
fetish|fetishes|kinky|kink
bondage
stripper|strippers|striptease|stripclub
lingerie
swinger|swingers
threesome
playboy|penthouse
boobs|tits|pussy|cock|cocks|dick|dicks|slut|sluts|whore|whores|horny
onlyfans
bet|bets|bettor|bettors|wager|wagers|wagering|wette|wetten|apuesta|apuestas
betting
bookie|bookies|bookmaker|bookmakers|sportsbook|sportsbooks
casino|casinos|kasino|cazino
gamble|gambler|gamblers|gambles|gambling|gluecksspiel
jackpot|jackpots
poker|holdem
slots|slot
roulette|blackjack|baccarat|craps
bingo|keno
lottery|lotteries|lotto|lottos|sweepstake|sweepstakes|raffle|raffles
pills|pill|tablets|capsules
viagra|sildenafil|kamagra
cialis|tadalafil
levitra|vardenafil
xanax|alprazolam|valium|diazepam|lorazepam|clonazepam|ambien|zolpidem
tramadol|oxycodone|oxycontin|percocet|vicodin|hydrocodone|codeine|fentanyl
phentermine|adderall|ritalin|modafinil
steroid|steroids|anabolic|hgh
pharmacy|pharmacies|pharma|drugstore|drugstores|apotheke|farmacia
prescription|prescriptions|rx
erectile|impotence|enlargement
slimming|weightloss
crack|cracks|cracked
keygen|serials
torrent|torrents
warez
spam|spams|spamming|spammy
backlink|backlinks
followers
clickbait
payday
loan|loans
forex
replica|replicas|counterfeit|knockoff|knockoffs
ad|ads|advert|adverts|advertisement|advertisements|advertising|banner|banners|sponsored
popup|popups
affiliate|affiliates
tracker|trackers|tracking
free|freebie|freebies|gratis|cheap|cheaper|cheapest|discount|discounts|bonus|bonuses|promo|
win|wins|winner|winners
"""
SOFT_TERMS = tuple(_SOFT.replace("|\n", "|").split())
